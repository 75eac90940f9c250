-- The rendered offenders of each timesheet check on the update feed, as a list.
WITH delivered AS (SELECT * FROM judged_updates JOIN timesheet_updates USING (update_id)),
repeated_keys AS (
    SELECT [coalesce(part, '<null>') FOR part IN [employee_id, project_id, date]] AS parts
    FROM timesheet_updates
    GROUP BY employee_id, project_id, date
    HAVING count(*) > 1
)
SELECT 'not_null' AS check_name, 'employee_id' AS column_name, list('<null>') AS offenders
    FROM delivered WHERE employee_id IS NULL
UNION ALL SELECT 'not_null', 'project_id', list('<null>') FROM delivered WHERE project_id IS NULL
UNION ALL SELECT 'relationships', 'employee_id', list(employee_id)
    FROM delivered ANTI JOIN employees USING (employee_id) WHERE employee_id IS NOT NULL
UNION ALL SELECT 'relationships', 'project_id', list(project_id)
    FROM delivered ANTI JOIN projects USING (project_id) WHERE project_id IS NOT NULL
UNION ALL SELECT 'date_parseable', 'date', list(coalesce(date, '<null>'))
    FROM delivered WHERE date_flagged
UNION ALL SELECT 'hours_in_range', 'hours', list(coalesce(hours, '<null>'))
    FROM delivered WHERE hours_flagged
UNION ALL
SELECT 'unique_natural_key', 'employee_id+project_id+date', list(array_to_string(parts, '/'))
    FROM repeated_keys
