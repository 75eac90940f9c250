SELECT project_id, project_name, valid_budget AS budget FROM judged_projects
