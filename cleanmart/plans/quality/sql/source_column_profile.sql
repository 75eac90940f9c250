WITH cells AS (
    SELECT 'timesheets' AS source_table, *
    FROM timesheets UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (employee_id, project_id, date, hours)
    )
    UNION ALL
    SELECT 'employees', *
    FROM employees UNPIVOT INCLUDE NULLS (value FOR column_name IN (employee_id, name, role))
    UNION ALL
    SELECT 'projects', *
    FROM projects UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (project_id, project_name, budget)
    )
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY source_table, column_name, value) AS frequency
    FROM cells
),
profiled (source_table, column_name) AS (
    SELECT 'timesheets', unnest(['employee_id', 'project_id', 'date', 'hours'])
    UNION ALL SELECT 'employees', unnest(['employee_id', 'name', 'role'])
    UNION ALL SELECT 'projects', unnest(['project_id', 'project_name', 'budget'])
)
SELECT
    source_table,
    column_name,
    count(frequency) AS row_count,
    count(frequency) - count(value) AS null_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM profiled
LEFT JOIN counted USING (source_table, column_name)
GROUP BY source_table, column_name
