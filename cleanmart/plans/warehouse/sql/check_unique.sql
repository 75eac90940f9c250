SELECT source_table, unique_field, count(*) AS n_records
FROM (
    SELECT 'projects' AS source_table, project_id AS unique_field FROM projects
    UNION ALL SELECT 'employees', employee_id FROM employees
)
GROUP BY ALL
HAVING count(unique_field) > 1
