SELECT
    'timesheets' AS source_table,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate IN ('missing_employee', 'bad_date', 'bad_hours')) AS invalid_rows,
    count(*) FILTER (fate IN ('missing_project', 'unknown_employee', 'unknown_project'))
        AS dangling_rows,
    0::BIGINT AS review_rows,
    count(*) FILTER (fate = 'accepted') AS accepted_rows
FROM judged_timesheets
UNION ALL
SELECT
    'employees', count(*), count(employee_id) - count(DISTINCT employee_id),
    count(*) - count(employee_id), 0,
    (SELECT count(*) FROM dim_employees WHERE name IS NULL OR role IS NULL),
    (SELECT count(*) FROM dim_employees WHERE name IS NOT NULL AND role IS NOT NULL)
FROM employees
UNION ALL
SELECT
    'projects', count(*), count(project_id) - count(DISTINCT project_id),
    count(*) - count(project_id), 0,
    (SELECT count(*) FROM dim_projects WHERE project_name IS NULL OR budget IS NULL),
    (SELECT count(*) FROM dim_projects WHERE project_name IS NOT NULL AND budget IS NOT NULL)
FROM projects
