SELECT
    md5(concat_ws('|', employee_id, project_id, date)) AS timesheet_id,
    employee_id, project_id, date,
    coalesce(winner.hours, exported.hours) AS hours,
    update_id,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN exported.hours IS NULL THEN 'inserted'
        ELSE 'updated' END AS action
FROM (
    SELECT employee_id, project_id, date, min(hours) AS hours
    FROM int_timesheets_validated
    GROUP BY ALL
) exported
FULL JOIN winning_updates winner USING (employee_id, project_id, date)
