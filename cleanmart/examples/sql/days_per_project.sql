SELECT project_id, count(DISTINCT date)::INTEGER AS days_worked FROM fct_timesheets GROUP BY ALL
