SELECT employee_id, project_id, date, hours, fate AS reason
FROM judged_timesheets
WHERE fate <> 'accepted'
