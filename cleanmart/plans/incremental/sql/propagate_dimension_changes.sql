WITH new_employees AS (
    SELECT DISTINCT ON (employee_id) *
    FROM (
        SELECT employee_id, name, role, true AS listed FROM employee_listings
        WHERE extract_date = (SELECT max(extract_date) FROM employee_extracts)
        UNION ALL SELECT *, false FROM dim_employees
    )
    ORDER BY listed DESC
),
new_projects AS (
    SELECT DISTINCT ON (project_id) *
    FROM (
        SELECT project_id, project_name, budget, true AS listed FROM project_history_snapshot
        WHERE valid_to IS NULL
        UNION ALL SELECT *, false FROM dim_projects
    )
    ORDER BY listed DESC
)
SELECT
    timesheet_id, employee_id, e.name AS employee_name, e.role AS employee_role,
    project_id, p.project_name, p.budget AS project_budget, date, hours,
    CASE
        WHEN old_e.employee_id IS NULL OR old_p.project_id IS NULL THEN 'admitted'
        WHEN (e.name, e.role, p.project_name, p.budget)
            IS DISTINCT FROM (old_e.name, old_e.role, old_p.project_name, old_p.budget)
            THEN 'restated'
        ELSE 'kept'
    END AS action
FROM (SELECT * EXCLUDE (hours), min(hours) AS hours FROM stg_timesheets GROUP BY ALL)
JOIN new_employees e USING (employee_id)
JOIN new_projects p USING (project_id)
LEFT JOIN dim_employees old_e USING (employee_id)
LEFT JOIN dim_projects old_p USING (project_id)
