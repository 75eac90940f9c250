SELECT
    project_id, date_trunc('month', work_date)::DATE AS month, known_project,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'accepted') AS accepted_rows,
    count(*) FILTER (fate <> 'accepted') / count(*) AS reject_rate
FROM judged_timesheets
GROUP BY ALL
