-- The extract dates of each source, with their neighbors.
SELECT
    *,
    lag(extract_date) OVER in_order AS previous_date,
    lead(extract_date) OVER in_order AS next_date,
    max(extract_date) OVER (PARTITION BY source_table) AS latest_date
FROM (
    SELECT 'employees' AS source_table, extract_date FROM employee_extracts
    UNION SELECT 'projects', extract_date FROM project_extracts
)
WINDOW in_order AS (PARTITION BY source_table ORDER BY extract_date)
