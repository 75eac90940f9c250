WITH months AS (
    SELECT
        project_id,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM agg_hours_per_project_monthly
    GROUP BY project_id
)
SELECT
    project_id,
    month,
    coalesce(total_hours, 0)::DECIMAL(18, 2) AS hours,
    sum(total_hours) OVER so_far::DECIMAL(18, 2) AS cumulative_hours,
    budget::DOUBLE / sum(total_hours) OVER so_far::DOUBLE AS budget_per_hour_to_date
FROM months
JOIN dim_projects USING (project_id)
LEFT JOIN agg_hours_per_project_monthly USING (project_id, month)
WINDOW so_far AS (PARTITION BY project_id ORDER BY month)
