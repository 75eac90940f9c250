SELECT employee_id, project_id, count(*) AS timesheet_count
FROM fct_timesheets
GROUP BY ALL
ORDER BY project_id, employee_id
