SELECT employee_id, sum(hours)::DECIMAL(12, 2) AS total_hours FROM fct_timesheets GROUP BY ALL
