SELECT
    CASE WHEN date IS NULL THEN 'missing' WHEN work_date IS NULL THEN 'unparseable' ELSE shape END
        AS date_format,
    date_trunc('month', work_date)::DATE AS month,
    count(*) AS row_count,
    count(DISTINCT date) AS distinct_texts,
    count(*) FILTER (
        shape = 'day_first' AND day(work_date) <= 12 AND day(work_date) <> month(work_date)
    ) AS ambiguous_rows
FROM judged_timesheets
GROUP BY ALL
