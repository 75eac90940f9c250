SELECT 'employees' AS name, count(*) AS row_count FROM employees
UNION ALL SELECT 'projects', count(*) FROM projects
UNION ALL SELECT 'timesheets', count(*) FROM timesheets
UNION ALL SELECT 'employee_extracts', count(*) FROM employee_extracts
UNION ALL SELECT 'project_extracts', count(*) FROM project_extracts
UNION ALL SELECT 'timesheet_updates', count(*) FROM timesheet_updates
UNION ALL SELECT 'source_files', count(*) FROM source_files
