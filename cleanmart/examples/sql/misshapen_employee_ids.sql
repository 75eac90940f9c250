SELECT * FROM timesheets WHERE NOT regexp_full_match(employee_id, 'E\d+')
