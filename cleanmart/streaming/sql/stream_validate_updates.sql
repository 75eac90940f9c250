SELECT update_id, employee_id, project_id, work_date AS date, valid_hours AS hours, status
FROM judged_updates
