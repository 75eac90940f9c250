SELECT DISTINCT ON (employee_id) *
FROM employees
WHERE employee_id IS NOT NULL
ORDER BY employee_id, name NULLS LAST, role NULLS LAST
