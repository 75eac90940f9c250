-- The marts are joined to their dimensions, so their three checks can have no offenders.
WITH declared (check_name, source_table, column_name, severity) AS (
    VALUES
        ('unique', 'projects', 'project_id', 'error'),
        ('not_null', 'projects', 'project_id', 'error'),
        ('not_null', 'projects', 'project_name', 'warn'),
        ('invalid_budget', 'projects', 'budget', 'warn'),
        ('unique', 'employees', 'employee_id', 'error'),
        ('not_null', 'employees', 'employee_id', 'error'),
        ('not_null', 'employees', 'name', 'warn'),
        ('not_null', 'employees', 'role', 'warn'),
        ('accepted_values', 'employees', 'role', 'error'),
        ('unique_natural_key', 'timesheets', 'employee_id+project_id+date', 'error'),
        ('not_null', 'timesheets', 'employee_id', 'error'),
        ('relationships', 'timesheets', 'employee_id', 'error'),
        ('not_null', 'timesheets', 'project_id', 'error'),
        ('relationships', 'timesheets', 'project_id', 'error'),
        ('date_parseable', 'timesheets', 'date', 'error'),
        ('hours_in_range', 'timesheets', 'hours', 'error'),
        ('relationships', 'fct_timesheets', 'employee_id', 'error'),
        ('relationships', 'fct_timesheets', 'project_id', 'error'),
        ('relationships', 'agg_hours_per_project_monthly', 'project_id', 'error')
)
SELECT
    check_name, source_table, column_name, severity,
    count(rendering) AS failures,
    if(failures = 0, 'pass', severity) AS outcome
FROM declared
LEFT JOIN rendered_offenders USING (check_name, source_table, column_name)
GROUP BY check_name, source_table, column_name, severity
