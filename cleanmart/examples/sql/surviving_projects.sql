SELECT project_id, project_name, budget, count(*) OVER (PARTITION BY project_id) AS copies
FROM judged_projects
QUALIFY copy = 1
