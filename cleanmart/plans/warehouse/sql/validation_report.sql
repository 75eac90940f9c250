SELECT
    check_name,
    source_table,
    if(check_name = 'relationships', column_name || ' -> ' || replace(column_name, '_id', 's'),
        column_name) AS "column",
    if(c.severity = 'error', 'hard', 'soft') AS severity,
    if(c.severity = 'error', 'rejected', 'review') AS status,
    count(*) AS failing_row_count,
    array_to_string(list_sort(list(DISTINCT rendering))[:10], ', ') AS sample_failing_values,
    CASE
        WHEN c.severity = 'warn' THEN 'kept in dim, flagged warn'
        WHEN check_name = 'accepted_values' THEN 'kept in dim, with the role as given'
        WHEN check_name = 'relationships'
            THEN 'dropped in int_timesheets_validated (the id is not on file)'
        WHEN (check_name, source_table, column_name) = ('not_null', 'timesheets', 'project_id')
            THEN 'dropped in int_timesheets_validated (no project_id)'
        ELSE 'dropped in stg_' || source_table || CASE check_name
            WHEN 'not_null' THEN ' (no ' || column_name || ')'
            WHEN 'unique' THEN ' (one row per id is kept)'
            WHEN 'unique_natural_key' THEN ' (one row per key is kept)'
            WHEN 'date_parseable' THEN ' (unreadable date)'
            WHEN 'hours_in_range' THEN ' (unusable hours)'
        END
    END AS how_handled
FROM run_data_checks c
JOIN rendered_offenders USING (check_name, source_table, column_name)
GROUP BY check_name, source_table, column_name, c.severity
