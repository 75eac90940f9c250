SELECT * FROM hours_per_employee ORDER BY total_hours DESC, employee_id
