WITH dated AS (
    SELECT
        *,
        (SELECT min(extract_date) FROM employee_extracts WHERE employee_id = u.employee_id) AS e,
        (SELECT min(extract_date) FROM project_extracts p WHERE p.project_id = u.project_id) AS p
    FROM judged_updates u
    WHERE status IN ('accepted', 'unknown_employee', 'unknown_project')
)
SELECT
    update_id, employee_id, project_id, batch_date,
    CASE WHEN e IS NULL OR p IS NULL THEN 'held' WHEN greatest(e, p) > batch_date THEN 'recovered'
        ELSE 'immediate' END AS status,
    CASE WHEN e IS NOT NULL AND p IS NOT NULL THEN greatest(batch_date, e, p) END AS released_on,
    (released_on - batch_date)::INTEGER AS days_held
FROM dated
