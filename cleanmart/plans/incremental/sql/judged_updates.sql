-- Each update once, with its readings and its status.
SELECT
    u.*, d.work_date, d.date_flagged, n.any_hours, n.valid_hours, n.hours_flagged,
    make_timestamp(epoch_us(u.submitted_at)) AS submitted_utc,
    CASE
        WHEN u.employee_id IS NULL THEN 'missing_employee'
        WHEN d.work_date IS NULL THEN 'bad_date'
        WHEN n.valid_hours IS NULL THEN 'bad_hours'
        WHEN u.project_id IS NULL THEN 'missing_project'
        WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = u.employee_id)
            THEN 'unknown_employee'
        WHEN NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = u.project_id)
            THEN 'unknown_project'
        ELSE 'accepted'
    END AS status
FROM (SELECT *, count(*) AS deliveries FROM timesheet_updates GROUP BY ALL) u
JOIN date_readings d ON d.text IS NOT DISTINCT FROM u.date
JOIN number_readings n ON n.text IS NOT DISTINCT FROM u.hours
