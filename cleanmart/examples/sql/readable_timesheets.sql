SELECT employee_id, project_id, work_date AS date, any_hours AS hours
FROM judged_timesheets
WHERE work_date IS NOT NULL AND any_hours IS NOT NULL
