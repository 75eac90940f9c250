-- Every raw timesheet row with its readings and what becomes of it.
SELECT
    t.*,
    d.shape, d.work_date, d.date_flagged, n.any_hours, n.valid_hours, n.hours_flagged,
    coalesce(t.employee_id IN (SELECT employee_id FROM employees), false) AS known_employee,
    coalesce(t.project_id IN (SELECT project_id FROM projects), false) AS known_project,
    CASE
        WHEN row_number() OVER (
            PARTITION BY t.employee_id, t.project_id, t.date ORDER BY t.hours NULLS LAST
        ) > 1 THEN 'duplicate'
        WHEN t.employee_id IS NULL THEN 'missing_employee'
        WHEN d.work_date IS NULL THEN 'bad_date'
        WHEN n.valid_hours IS NULL THEN 'bad_hours'
        WHEN t.project_id IS NULL THEN 'missing_project'
        WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id)
            THEN 'unknown_employee'
        WHEN NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = t.project_id)
            THEN 'unknown_project'
        ELSE 'accepted'
    END AS fate
FROM timesheets t
JOIN date_readings d ON d.text IS NOT DISTINCT FROM t.date
JOIN number_readings n ON n.text IS NOT DISTINCT FROM t.hours
