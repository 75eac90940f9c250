SELECT
    md5(concat_ws('|', employee_id, project_id, date)) AS timesheet_id,
    employee_id, name AS employee_name, role AS employee_role,
    project_id, project_name, budget AS project_budget, date, hours, update_id
FROM winning_updates
JOIN dim_employees USING (employee_id)
JOIN dim_projects USING (project_id)
