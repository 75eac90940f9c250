SELECT role, count(*) AS employees FROM stg_employees GROUP BY role
