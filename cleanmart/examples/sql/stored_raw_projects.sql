SELECT * FROM projects
