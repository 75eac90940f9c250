WITH marked AS (
    SELECT
        *,
        coalesce(lag(extract_date) OVER alike <> previous_date, true) AS opens,
        coalesce(lead(extract_date) OVER alike <> next_date, true) AS closes
    FROM employee_listings
    JOIN extract_calendars USING (extract_date)
    WHERE source_table = 'employees'
    WINDOW alike AS (PARTITION BY employee_id, name, role ORDER BY extract_date)
)
SELECT
    employee_id,
    max(extract_date) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY extract_date)
        AS valid_from,
    next_date AS valid_to,
    name,
    role
FROM marked
QUALIFY closes
