WITH issues (source_table, member_id, issue, raw_value) AS (
    SELECT 'projects', project_id, 'invalid_budget', budget FROM judged_projects
        WHERE copy = 1 AND project_id IS NOT NULL AND valid_budget IS NULL
    UNION ALL SELECT 'projects', project_id, 'missing_name', NULL FROM dim_projects
        WHERE project_name IS NULL
    UNION ALL SELECT 'employees', employee_id, 'missing_name', NULL FROM dim_employees
        WHERE name IS NULL
    UNION ALL SELECT 'employees', employee_id, 'missing_role', NULL FROM dim_employees
        WHERE role IS NULL
),
logged (source_table, member_id, hours) AS (
    SELECT 'projects', project_id, hours FROM fct_timesheets
    UNION ALL SELECT 'employees', employee_id, hours FROM fct_timesheets
)
SELECT
    source_table, member_id, issue, raw_value,
    count(hours) AS timesheet_count,
    coalesce(sum(hours), 0)::DECIMAL(18, 2) AS total_hours
FROM issues
LEFT JOIN logged USING (source_table, member_id)
GROUP BY ALL
