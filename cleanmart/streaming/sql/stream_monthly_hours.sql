SELECT
    project_id, date_trunc('month', date)::DATE AS month,
    count(*)::INTEGER AS timesheet_count,
    sum(hours)::DECIMAL(12, 2) AS total_hours,
    count(DISTINCT employee_id)::INTEGER AS distinct_employees
FROM winning_updates
GROUP BY ALL
