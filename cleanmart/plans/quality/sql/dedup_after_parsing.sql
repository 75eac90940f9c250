SELECT
    md5(concat_ws('|', employee_id, project_id, work_date)) AS timesheet_id,
    employee_id, project_id, work_date AS date,
    min(valid_hours) AS hours,
    count(*) AS copies,
    count(DISTINCT t.date) AS spellings
FROM judged_timesheets t
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL
    AND work_date IS NOT NULL AND valid_hours IS NOT NULL
GROUP BY employee_id, project_id, work_date
