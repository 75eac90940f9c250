SELECT
    date_trunc('month', f.date)::DATE AS month,
    l.role AS role_then,
    count(*) AS timesheet_count,
    sum(f.hours)::DECIMAL(18, 2) AS total_hours,
    sum(if(l.role IS DISTINCT FROM f.employee_role, f.hours, 0))::DECIMAL(18, 2) AS reassigned_hours
FROM fct_timesheets f
ASOF LEFT JOIN employee_listings l ON f.employee_id = l.employee_id AND f.date >= l.extract_date
GROUP BY ALL
