WITH listings AS (
    SELECT DISTINCT ON (project_id, extract_date)
        project_id, extract_date, project_name, valid_budget
    FROM project_extracts
    JOIN number_readings ON text IS NOT DISTINCT FROM budget
    WHERE project_id IS NOT NULL
    ORDER BY project_id, extract_date, project_name NULLS LAST, budget NULLS LAST
),
marked AS (
    SELECT
        *,
        coalesce(lag(extract_date) OVER alike <> previous_date, true) AS opens,
        coalesce(lead(extract_date) OVER alike <> next_date, true) AS closes
    FROM listings
    JOIN extract_calendars USING (extract_date)
    WHERE source_table = 'projects'
    WINDOW alike AS (PARTITION BY project_id, project_name, valid_budget ORDER BY extract_date)
)
SELECT
    project_id,
    max(extract_date) FILTER (opens) OVER (PARTITION BY project_id ORDER BY extract_date)
        AS valid_from,
    next_date AS valid_to,
    project_name,
    valid_budget AS budget
FROM marked
QUALIFY closes
