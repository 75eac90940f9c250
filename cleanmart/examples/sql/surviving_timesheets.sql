SELECT employee_id, project_id, date, hours FROM judged_timesheets WHERE fate <> 'duplicate'
