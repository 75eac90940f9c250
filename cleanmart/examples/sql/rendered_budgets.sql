SELECT *, coalesce(project_id, '<null>') || '(' || coalesce(budget, '<null>') || ')' AS rendering
FROM projects
