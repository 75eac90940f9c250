SELECT
    project_id,
    row_number() OVER (team ORDER BY hours DESC, employee_id)::INTEGER AS position,
    employee_id,
    name AS employee_name,
    hours::DECIMAL(18, 2) AS total_hours,
    hours::DOUBLE / sum(hours) OVER team::DOUBLE AS hours_share
FROM assignment_hours
JOIN dim_employees USING (employee_id)
WINDOW team AS (PARTITION BY project_id)
QUALIFY position <= 3
