WITH verdicts (column_name, raw_value, flagged, kept) AS (
    SELECT 'date', date, date_flagged, work_date IS NOT NULL FROM judged_timesheets
    UNION ALL SELECT 'hours', hours, hours_flagged, valid_hours IS NOT NULL FROM judged_timesheets
)
SELECT
    column_name, raw_value,
    if(kept, 'flagged_but_kept', 'dropped_unflagged') AS verdict,
    count(*) AS n_rows
FROM verdicts
WHERE flagged = kept
GROUP BY ALL
