SELECT project_id, project_name, budget, amount FROM judged_projects
