-- Every raw number text, read as hours and as a budget, with the checks' verdicts.
WITH texts AS (
    SELECT hours AS text FROM timesheets
    UNION SELECT hours FROM timesheet_updates
    UNION SELECT budget FROM projects
    UNION SELECT budget FROM project_extracts
),
numbers AS (
    SELECT
        text,
        CASE
            WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(text, ' ')
        END AS number
    FROM texts
)
SELECT
    text,
    try_cast(number AS DECIMAL(5, 2)) AS any_hours,
    CASE WHEN any_hours > 0 AND any_hours <= 24 THEN any_hours END AS valid_hours,
    try_cast(number AS DOUBLE) AS unrounded,
    NOT coalesce(unrounded > 0 AND unrounded <= 24, false) AS hours_flagged,
    try_cast(number AS DECIMAL(12, 2)) AS amount,
    CASE WHEN amount >= 0 THEN amount END AS valid_budget
FROM numbers
