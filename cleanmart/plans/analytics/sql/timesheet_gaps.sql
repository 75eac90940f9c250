WITH neighbors AS (
    SELECT
        employee_id,
        date AS last_logged,
        lead(date) OVER (PARTITION BY employee_id ORDER BY date) AS next_logged
    FROM fct_timesheets
),
skipped AS (
    SELECT *, unnest(range(last_logged + 1, next_logged, INTERVAL 1 DAY)) AS day
    FROM neighbors
    WHERE next_logged > last_logged + 1
)
SELECT employee_id, last_logged, next_logged, count(*)::INTEGER AS missing_weekdays
FROM skipped
WHERE isodow(day) <= 5
GROUP BY ALL
