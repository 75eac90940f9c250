SELECT project_id, project_name, valid_budget AS budget
FROM judged_projects
WHERE copy = 1 AND project_id IS NOT NULL
