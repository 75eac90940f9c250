SELECT
    m.project_id, p.project_name, date_trunc('month', m.date)::DATE AS month,
    count(*)::INTEGER AS timesheet_count,
    sum(m.hours)::DECIMAL(12, 2) AS total_hours,
    count(DISTINCT m.employee_id)::INTEGER AS distinct_employees,
    max(w.last_batch) AS last_batch
FROM merge_timesheet_updates m
JOIN dim_projects p ON p.project_id = m.project_id
LEFT JOIN winning_updates w ON w.update_id = m.update_id
GROUP BY ALL
