SELECT *
FROM stg_timesheets
SEMI JOIN employees USING (employee_id)
SEMI JOIN projects USING (project_id)
