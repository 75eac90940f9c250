SELECT DISTINCT employee_id, project_id, date FROM judged_timesheets WHERE fate = 'duplicate'
