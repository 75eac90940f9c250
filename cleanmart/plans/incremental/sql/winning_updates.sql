-- The latest valid update of each entry.
SELECT
    employee_id, project_id, work_date AS date, valid_hours AS hours, update_id, submitted_utc,
    max(batch_date) OVER entry AS last_batch
FROM judged_updates
WHERE status = 'accepted'
WINDOW entry AS (PARTITION BY employee_id, project_id, work_date)
QUALIFY row_number() OVER (entry ORDER BY submitted_utc DESC, update_id DESC) = 1
