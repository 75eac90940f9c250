SELECT
    * EXCLUDE (work_date),
    md5(concat(employee_id, '|', project_id, '|', work_date)) AS timesheet_id
FROM strictly_read_dates
