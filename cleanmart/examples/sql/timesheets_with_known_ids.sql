SELECT employee_id, project_id, date, hours
FROM judged_timesheets
WHERE known_employee AND known_project
