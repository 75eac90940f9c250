-- The surviving row of each employee in each extract.
SELECT DISTINCT ON (employee_id, extract_date) *
FROM employee_extracts
WHERE employee_id IS NOT NULL
ORDER BY employee_id, extract_date, name NULLS LAST, role NULLS LAST
