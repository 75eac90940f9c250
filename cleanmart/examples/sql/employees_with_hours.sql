SELECT * REPLACE (coalesce(total_hours, 0) AS total_hours)
FROM dim_employees
LEFT JOIN hours_per_employee USING (employee_id)
