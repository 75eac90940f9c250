SELECT role AS value_field, count(*) AS n_records
FROM employees
WHERE role NOT IN (SELECT role FROM accepted_roles)
GROUP BY role
