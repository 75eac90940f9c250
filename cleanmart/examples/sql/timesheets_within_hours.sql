SELECT employee_id, project_id, date, valid_hours AS hours
FROM judged_timesheets
WHERE valid_hours IS NOT NULL
