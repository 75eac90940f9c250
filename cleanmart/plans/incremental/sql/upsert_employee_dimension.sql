SELECT
    employee_id,
    last(name ORDER BY extract_date) AS name,
    last(role ORDER BY extract_date) AS role,
    min(extract_date) AS first_seen,
    max(extract_date) AS last_seen,
    max(extract_date) = (SELECT max(extract_date) FROM employee_extracts) AS is_active
FROM employee_listings
GROUP BY employee_id
