-- Totals of each project by month and, with a null month, over all time.
SELECT
    project_id, project_name, month,
    count(hours)::INTEGER AS timesheet_count,
    sum(hours)::DECIMAL(12, 2) AS total_hours,
    len(list_distinct(list(employee_id)))::INTEGER AS distinct_employees
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM fct_timesheets)
GROUP BY project_id, project_name, ROLLUP (month)
