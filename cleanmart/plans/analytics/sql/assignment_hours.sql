-- The hours of each employee on each project.
SELECT employee_id, project_id, sum(hours) AS hours FROM fct_timesheets GROUP BY ALL
