SELECT
    employee_id, date_trunc('week', date)::DATE AS week_start, employee_role AS role,
    count(DISTINCT date)::INTEGER AS days_worked,
    count(DISTINCT project_id)::INTEGER AS project_count,
    sum(hours)::DECIMAL(18, 2) AS total_hours,
    sum(if(isodow(date) > 5, hours, 0))::DECIMAL(18, 2) AS weekend_hours,
    greatest(sum(hours) - 40, 0)::DECIMAL(18, 2) AS overtime_hours
FROM fct_timesheets
GROUP BY ALL
