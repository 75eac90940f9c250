SELECT * FROM dim_projects WHERE project_name IS NULL OR budget IS NULL
