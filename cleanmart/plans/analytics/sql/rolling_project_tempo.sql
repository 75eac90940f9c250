SELECT
    d.project_id,
    d.date,
    (sum(f.hours) FILTER (f.date = d.date))::DECIMAL(18, 2) AS day_hours,
    sum(f.hours)::DECIMAL(18, 2) AS hours_28d,
    count(DISTINCT f.employee_id) AS employees_28d
FROM (SELECT DISTINCT project_id, date FROM fct_timesheets) d
JOIN fct_timesheets f ON f.project_id = d.project_id AND f.date BETWEEN d.date - 27 AND d.date
GROUP BY d.project_id, d.date
