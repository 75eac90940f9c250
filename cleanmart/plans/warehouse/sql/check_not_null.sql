SELECT 'employees' AS source_table, 'employee_id' AS column_name, *
    FROM employees WHERE employee_id IS NULL
UNION ALL BY NAME SELECT 'employees' AS source_table, 'name' AS column_name, *
    FROM employees WHERE name IS NULL
UNION ALL BY NAME SELECT 'employees' AS source_table, 'role' AS column_name, *
    FROM employees WHERE role IS NULL
UNION ALL BY NAME SELECT 'projects' AS source_table, 'project_id' AS column_name, *
    FROM projects WHERE project_id IS NULL
UNION ALL BY NAME SELECT 'projects' AS source_table, 'project_name' AS column_name, *
    FROM projects WHERE project_name IS NULL
UNION ALL BY NAME SELECT 'timesheets' AS source_table, 'employee_id' AS column_name, *
    FROM timesheets WHERE employee_id IS NULL
UNION ALL BY NAME SELECT 'timesheets' AS source_table, 'project_id' AS column_name, *
    FROM timesheets WHERE project_id IS NULL
