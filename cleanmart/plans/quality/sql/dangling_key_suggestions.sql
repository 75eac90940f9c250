WITH ids (column_name, id, n_rows) AS (
    SELECT column_name, from_field, count(*) FROM check_relationships GROUP BY ALL
    UNION SELECT 'employee_id', employee_id, NULL FROM employees
    UNION SELECT 'project_id', project_id, NULL FROM projects
),
forms AS (
    SELECT
        *,
        regexp_replace(
            translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            '(?s)^(.)0+',
            '\1'
        ) AS plain
    FROM ids
)
SELECT
    stray.column_name, stray.id AS raw_id, stray.n_rows,
    count(parent.id) AS candidates,
    CASE WHEN candidates = 1 THEN min(parent.id) END AS suggested_id
FROM forms stray
LEFT JOIN (SELECT * FROM forms WHERE n_rows IS NULL) parent USING (column_name, plain)
WHERE stray.n_rows IS NOT NULL
GROUP BY stray.column_name, stray.id, stray.n_rows
