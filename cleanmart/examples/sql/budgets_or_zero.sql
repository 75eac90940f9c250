SELECT * REPLACE (coalesce(budget, 0) AS budget) FROM dim_projects
