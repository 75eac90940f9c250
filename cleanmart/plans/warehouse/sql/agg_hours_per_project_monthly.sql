SELECT * FROM project_rollups WHERE month IS NOT NULL
