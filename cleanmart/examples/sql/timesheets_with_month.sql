SELECT * EXCLUDE (work_date), date_trunc('month', work_date)::DATE AS month FROM strictly_read_dates
