SELECT * FROM timesheets WHERE employee_id IS NOT NULL AND project_id IS NOT NULL
