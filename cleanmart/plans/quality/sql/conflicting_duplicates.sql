SELECT
    employee_id, project_id, date,
    count(*) AS copies,
    count(DISTINCT [hours]) AS variants,
    min(hours) AS kept_hours,
    min(valid_hours) AS min_valid_hours,
    max(valid_hours) AS max_valid_hours,
    count(valid_hours) > 0 AND count(valid_hours) FILTER (fate <> 'duplicate') = 0
        AS valid_entry_lost
FROM judged_timesheets
GROUP BY employee_id, project_id, date
HAVING variants > 1
