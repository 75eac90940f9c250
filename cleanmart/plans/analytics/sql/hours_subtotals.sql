SELECT
    [
        'project+role+quarter', 'project+role', 'project+quarter', 'project',
        'role+quarter', 'role', 'quarter', 'total'
    ][grouping(project_id, employee_role, quarter) + 1] AS grouped_by,
    project_id, employee_role AS role, quarter,
    count(*) AS timesheet_count,
    sum(hours)::DECIMAL(18, 2) AS total_hours,
    count(DISTINCT employee_id) AS distinct_employees
FROM (SELECT *, date_trunc('quarter', date)::DATE AS quarter FROM fct_timesheets)
GROUP BY CUBE (project_id, employee_role, quarter)
HAVING count(*) > 0
