SELECT
    employee_id, date,
    sum(hours)::DECIMAL(18, 2) AS total_hours,
    count(*)::INTEGER AS project_count,
    max(submitted_utc) AS last_submitted_at
FROM winning_updates
GROUP BY employee_id, date
HAVING sum(hours) > 24
