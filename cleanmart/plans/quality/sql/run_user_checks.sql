WITH offenders AS (
    SELECT * FROM rendered_offenders
    UNION ALL
    SELECT 'id_format', 'employees', 'employee_id', employee_id FROM employees
    WHERE NOT regexp_full_match(employee_id, 'E[0-9]+')
    UNION ALL
    SELECT 'id_format', 'projects', 'project_id', project_id FROM projects
    WHERE NOT regexp_full_match(project_id, 'P[0-9]+')
    UNION ALL
    SELECT 'daily_hours', 'fct_timesheets', 'hours', employee_id || '/' || date FROM fct_timesheets
    GROUP BY employee_id, date HAVING sum(hours) > 24
),
bound AS (
    SELECT check_name, source_table, column_name, 'built_in' AS origin, severity
    FROM run_data_checks
    UNION ALL VALUES
        ('id_format', 'employees', 'employee_id', 'user', 'error'),
        ('id_format', 'projects', 'project_id', 'user', 'warn'),
        ('daily_hours', 'fct_timesheets', 'hours', 'user', 'error')
)
SELECT
    bound.*,
    count(rendering) AS failures,
    if(failures = 0, 'pass', severity) AS outcome,
    nullif(failures, 0) AS reported_count,
    if(failures > 0, array_to_string(list_sort(list(DISTINCT rendering))[:10], ', '), NULL)
        AS reported_samples
FROM bound
LEFT JOIN offenders USING (check_name, source_table, column_name)
GROUP BY bound.check_name, bound.source_table, bound.column_name, origin, severity
