WITH wide AS (
    SELECT
        'employees' AS source_table, extract_date, count(*) AS row_count,
        count(DISTINCT employee_id) FILTER (copies > 1) AS unique_id,
        count(*) - count(employee_id) AS null_id,
        count(*) - count(name) AS null_name,
        count(*) - count(role) AS null_role,
        count(DISTINCT role) FILTER (role NOT IN (SELECT role FROM accepted_roles)) AS accepted_role
    FROM (
        SELECT *, count(*) OVER (PARTITION BY extract_date, employee_id) AS copies
        FROM employee_extracts
    )
    GROUP BY extract_date
    UNION ALL BY NAME
    SELECT
        'projects' AS source_table, extract_date, count(*) AS row_count,
        count(DISTINCT project_id) FILTER (copies > 1) AS unique_id,
        count(*) - count(project_id) AS null_id,
        count(*) - count(project_name) AS null_name,
        count(*) - count(valid_budget) AS invalid_budget
    FROM (
        SELECT *, count(*) OVER (PARTITION BY extract_date, project_id) AS copies
        FROM project_extracts
        JOIN number_readings ON text IS NOT DISTINCT FROM budget
    )
    GROUP BY extract_date
),
history AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (source_table, extract_date, row_count))
    INTO NAME check_id VALUE failures
)
SELECT
    source_table, extract_date, check_id, row_count, failures,
    lag(failures) OVER in_order AS previous_failures,
    coalesce(
        failures * lag(row_count) OVER in_order > 2 * lag(failures) OVER in_order * row_count, false
    ) AS alert
FROM history
WINDOW in_order AS (PARTITION BY source_table, check_id ORDER BY extract_date)
