WITH teams AS (
    SELECT *, count(*) OVER (PARTITION BY project_id) AS size FROM assignment_hours
)
SELECT
    a.project_id AS project_a,
    b.project_id AS project_b,
    count(*) AS shared_employees,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM teams a
JOIN teams b ON a.employee_id = b.employee_id AND a.project_id < b.project_id
GROUP BY a.project_id, b.project_id, a.size, b.size
HAVING count(*) >= 2
