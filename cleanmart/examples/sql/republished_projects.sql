SELECT * FROM dim_projects
