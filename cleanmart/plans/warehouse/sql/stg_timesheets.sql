SELECT
    md5(concat(employee_id, '|', project_id, '|', work_date)) AS timesheet_id,
    employee_id, project_id, work_date AS date, valid_hours AS hours
FROM judged_timesheets
WHERE fate NOT IN ('duplicate', 'missing_employee', 'bad_date', 'bad_hours')
