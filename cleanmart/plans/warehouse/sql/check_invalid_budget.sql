SELECT project_id, project_name, budget FROM judged_projects WHERE valid_budget IS NULL
