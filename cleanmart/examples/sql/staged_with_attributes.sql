SELECT *
FROM stg_timesheets
LEFT JOIN dim_employees USING (employee_id)
LEFT JOIN dim_projects USING (project_id)
