-- One row per offender of a source check, as the validation report shows it.
SELECT
    'not_null' AS check_name, source_table, column_name,
    coalesce(
        CASE
            WHEN column_name = 'project_name' THEN project_id
            WHEN column_name IN ('name', 'role') THEN employee_id
        END,
        '<null>'
    ) AS rendering
FROM check_not_null
UNION ALL
SELECT
    'unique', source_table, if(source_table = 'projects', 'project_id', 'employee_id'), unique_field
FROM check_unique
UNION ALL
SELECT 'accepted_values', 'employees', 'role', value_field FROM check_accepted_values
UNION ALL
SELECT 'relationships', 'timesheets', column_name, from_field FROM check_relationships
UNION ALL
SELECT
    'unique_natural_key', 'timesheets', 'employee_id+project_id+date',
    concat_ws(
        '/',
        coalesce(employee_id, '<null>'), coalesce(project_id, '<null>'), coalesce(date, '<null>')
    )
FROM check_unique_natural_key
UNION ALL
SELECT 'hours_in_range', 'timesheets', 'hours', coalesce(hours, '<null>') FROM check_hours_in_range
UNION ALL
SELECT 'date_parseable', 'timesheets', 'date', coalesce(date, '<null>') FROM check_date_parseable
UNION ALL
SELECT
    'invalid_budget', 'projects', 'budget',
    coalesce(project_id, '<null>') || '(' || coalesce(budget, '<null>') || ')'
FROM check_invalid_budget
