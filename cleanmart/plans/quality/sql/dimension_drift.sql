WITH latest_employees AS (
    SELECT * FROM employee_listings
    WHERE extract_date = (SELECT max(extract_date) FROM employee_extracts)
),
latest_projects AS (SELECT * FROM project_history_snapshot WHERE valid_to IS NULL),
filed (source_table, member_id, attribute, value) AS (
    SELECT 'employees', employee_id, unnest(['name', 'role']), unnest([name, role])
    FROM dim_employees
    UNION ALL
    SELECT 'projects', project_id, unnest(['project_name', 'budget']),
        unnest([project_name, budget::TEXT])
    FROM dim_projects
),
listed (source_table, member_id, attribute, value) AS (
    SELECT 'employees', employee_id, unnest(['name', 'role']), unnest([name, role])
    FROM latest_employees
    UNION ALL
    SELECT 'projects', project_id, unnest(['project_name', 'budget']),
        unnest([project_name, budget::TEXT])
    FROM latest_projects
)
SELECT DISTINCT
    source_table,
    member_id,
    CASE
        WHEN filed.member_id IS NULL THEN 'not_on_file'
        WHEN listed.member_id IS NULL THEN 'not_in_extract'
        ELSE attribute
    END AS difference,
    CASE WHEN difference = attribute THEN filed.value END AS on_file,
    CASE WHEN difference = attribute THEN listed.value END AS in_extract
FROM filed
FULL JOIN listed USING (source_table, member_id, attribute)
WHERE filed.member_id IS NULL OR listed.member_id IS NULL
    OR filed.value IS DISTINCT FROM listed.value
