SELECT 'employee_id' AS column_name, employee_id AS from_field
FROM judged_timesheets WHERE employee_id IS NOT NULL AND NOT known_employee
UNION ALL
SELECT 'project_id', project_id
FROM judged_timesheets WHERE project_id IS NOT NULL AND NOT known_project
