WITH seen (source_table, member_id, issue, extract_date) AS (
    SELECT 'employees', employee_id, 'missing_name', extract_date FROM employee_extracts
        WHERE name IS NULL
    UNION SELECT 'employees', employee_id, 'missing_role', extract_date FROM employee_extracts
        WHERE role IS NULL
    UNION SELECT 'projects', project_id, 'missing_name', extract_date FROM project_extracts
        WHERE project_name IS NULL
    UNION SELECT 'projects', project_id, 'invalid_budget', extract_date FROM project_extracts
        JOIN number_readings ON text IS NOT DISTINCT FROM budget WHERE valid_budget IS NULL
),
marked AS (
    SELECT
        *,
        coalesce(lag(extract_date) OVER in_order <> previous_date, true) AS opens,
        coalesce(lead(extract_date) OVER in_order <> next_date, true) AS closes
    FROM seen
    JOIN extract_calendars USING (source_table, extract_date)
    WHERE member_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_table, member_id, issue ORDER BY extract_date)
),
runs AS (
    SELECT
        *,
        max(extract_date) FILTER (opens)
            OVER (PARTITION BY source_table, member_id, issue ORDER BY extract_date) AS opened_on
    FROM marked
)
SELECT
    source_table, member_id, issue, opened_on,
    next_date AS closed_on,
    (coalesce(next_date, latest_date) - opened_on)::INTEGER AS age_days,
    CASE WHEN next_date IS NOT NULL THEN 'closed' WHEN age_days > 60 THEN 'error' ELSE 'warn' END
        AS status
FROM runs
WHERE closes
