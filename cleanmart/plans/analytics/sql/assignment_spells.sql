WITH starts AS (
    SELECT employee_id, project_id, date AS start_date
    FROM fct_timesheets
    QUALIFY coalesce(
        date - lag(date) OVER (PARTITION BY employee_id, project_id ORDER BY date) > 14, true
    )
)
SELECT
    s.*,
    max(f.date) AS end_date,
    count(DISTINCT f.date)::INTEGER AS days_worked,
    sum(f.hours)::DECIMAL(18, 2) AS total_hours
FROM fct_timesheets f
ASOF JOIN starts s
    ON f.employee_id = s.employee_id AND f.project_id = s.project_id AND f.date >= s.start_date
GROUP BY ALL
