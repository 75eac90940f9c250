SELECT employee_id, name AS employee_name, role AS employee_role FROM employees
