SELECT date, sum(hours)::DECIMAL(14, 2) AS total_hours FROM stg_timesheets GROUP BY date
