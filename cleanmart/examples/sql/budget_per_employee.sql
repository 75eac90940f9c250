SELECT
    project_id,
    (round(budget::DOUBLE / nullif(distinct_employees, 0) * 10000)::DECIMAL(22, 0) * 0.0001)
        ::DECIMAL(18, 4) AS budget_per_employee
FROM rpt_project_economics
