SELECT
    check_name, 'timesheets' AS source_table, column_name, 'error' AS severity,
    coalesce(len(offenders), 0) AS failures,
    if(failures = 0, 'pass', 'error') AS outcome
FROM feed_findings
