SELECT
    'daily_hours' AS check_id, 'error' AS severity, employee_id, date AS period_start,
    sum(hours)::DECIMAL(18, 2) AS total_hours
FROM fct_timesheets GROUP BY ALL HAVING sum(hours) > 24
UNION ALL
SELECT
    'monthly_hours', 'warn', employee_id, date_trunc('month', date)::DATE,
    sum(hours)::DECIMAL(18, 2)
FROM fct_timesheets GROUP BY ALL HAVING sum(hours) > 200
