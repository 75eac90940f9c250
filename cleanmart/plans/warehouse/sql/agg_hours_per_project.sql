SELECT * EXCLUDE (month) FROM project_rollups WHERE month IS NULL
