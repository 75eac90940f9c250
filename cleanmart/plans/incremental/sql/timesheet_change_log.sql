WITH valid AS (SELECT * FROM judged_updates WHERE status = 'accepted'),
after_batch AS (
    SELECT DISTINCT ON (batch.batch_date, employee_id, project_id, work_date)
        batch.batch_date, employee_id, project_id, work_date AS date,
        winner.valid_hours AS new_hours, winner.update_id
    FROM valid batch
    JOIN valid winner USING (employee_id, project_id, work_date)
    WHERE winner.batch_date <= batch.batch_date
    ORDER BY winner.submitted_utc DESC, winner.update_id DESC
),
compared AS (
    SELECT *, coalesce(lag(new_hours) OVER entry, hours) AS old_hours
    FROM after_batch
    LEFT JOIN (
        SELECT employee_id, project_id, date, min(hours) AS hours
        FROM int_timesheets_validated
        GROUP BY ALL
    ) USING (employee_id, project_id, date)
    WINDOW entry AS (PARTITION BY employee_id, project_id, date ORDER BY batch_date)
)
SELECT
    batch_date, employee_id, project_id, date,
    if(old_hours IS NULL, 'inserted', 'corrected') AS change,
    old_hours, new_hours, update_id
FROM compared
WHERE new_hours IS DISTINCT FROM old_hours
