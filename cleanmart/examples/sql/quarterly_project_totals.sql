SELECT
    project_id, date_trunc('quarter', date)::DATE AS quarter,
    count(*)::INTEGER AS timesheet_count,
    sum(hours)::DECIMAL(12, 2) AS total_hours,
    count(DISTINCT employee_id)::INTEGER AS distinct_employees
FROM fct_timesheets
GROUP BY ALL
