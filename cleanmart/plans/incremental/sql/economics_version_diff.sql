WITH merged AS (
    SELECT
        project_id,
        sum(hours)::DECIMAL(12, 2) AS new_hours,
        count(DISTINCT employee_id)::INTEGER AS new_employees
    FROM merge_timesheet_updates
    GROUP BY project_id
)
SELECT
    project_id,
    total_hours AS old_hours,
    new_hours,
    (new_hours - total_hours)::DECIMAL(12, 2) AS hours_change,
    distinct_employees AS old_employees,
    new_employees,
    budget_per_hour AS old_budget_per_hour,
    (round(budget::DOUBLE / new_hours::DOUBLE * 10000)::DECIMAL(22, 0) * 0.0001)::DECIMAL(18, 4)
        AS new_budget_per_hour
FROM rpt_project_economics
JOIN merged USING (project_id)
WHERE total_hours <> new_hours OR distinct_employees <> new_employees
