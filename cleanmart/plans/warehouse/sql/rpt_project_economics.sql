SELECT
    project_id, project_name, budget,
    coalesce(sum(hours), 0)::DECIMAL(12, 2) AS total_hours,
    count(DISTINCT employee_id)::INTEGER AS distinct_employees,
    (round(budget::DOUBLE / sum(hours)::DOUBLE * 10000)::DECIMAL(22, 0) * 0.0001)::DECIMAL(18, 4)
        AS budget_per_hour
FROM dim_projects
LEFT JOIN int_timesheets_validated USING (project_id)
GROUP BY project_id, project_name, budget
