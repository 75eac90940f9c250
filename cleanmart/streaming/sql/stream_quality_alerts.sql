SELECT
    submitted_utc::DATE AS submitted_on,
    count(*) AS updates,
    count(*) FILTER (employee_id IS NULL OR project_id IS NULL) AS missing_ids,
    count(*) FILTER (date_flagged) AS bad_dates,
    count(*) FILTER (hours_flagged) AS bad_hours,
    count(*) FILTER (employee_id IS NULL OR project_id IS NULL OR date_flagged OR hours_flagged)
        AS failing,
    failing * 10 > updates AS alert
FROM judged_updates
GROUP BY submitted_on
