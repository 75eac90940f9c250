WITH offenders (column_name, raw_value) AS (
    SELECT * FROM check_relationships
    UNION ALL SELECT 'date', date FROM check_date_parseable
    UNION ALL SELECT 'hours', hours FROM check_hours_in_range
)
SELECT
    column_name, raw_value,
    count(*) AS approx_rows,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS failing_rows
FROM offenders
GROUP BY column_name, raw_value
QUALIFY approx_rows * 50 >= failing_rows
