SELECT
    check_name, column_name,
    len(offenders) AS failures,
    array_to_string(list_sort(list_distinct(offenders))[:10], ', ') AS samples
FROM feed_findings
WHERE offenders IS NOT NULL
