SELECT
    employee_id, project_id, date,
    count(*) AS n_rows,
    if(project_id IS NULL, 'null_key', 'duplicate_key') AS violation
FROM stg_timesheets
GROUP BY employee_id, project_id, date
HAVING n_rows > 1 OR project_id IS NULL
