SELECT project_id, employee_role, count(*)::INTEGER AS timesheet_count
FROM fct_timesheets
GROUP BY ALL
