SELECT
    project_id, project_name, budget,
    if(max(date) IS NULL, 'not_started', 'stalled') AS status,
    max(date) AS last_date,
    (DATE '2024-12-31' - max(date))::INTEGER AS idle_days,
    coalesce(sum(hours), 0)::DECIMAL(18, 2) AS total_hours
FROM dim_projects
LEFT JOIN (SELECT * FROM int_timesheets_validated WHERE date <= '2024-12-31') USING (project_id)
WHERE budget > 0
GROUP BY project_id, project_name, budget
HAVING idle_days IS NULL OR idle_days > 90
