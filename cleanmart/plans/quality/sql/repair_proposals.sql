WITH rejected AS (
    SELECT
        t.*,
        d.lenient_date,
        trim(t.date, ' ') AS bare_date,
        trim(t.hours, ' ') AS bare_hours,
        regexp_replace(regexp_replace(bare_hours, 'h$', ''), ',(\d\d? *)$', '.\1') AS as_number
    FROM judged_timesheets t
    JOIN date_readings d ON d.text = t.date
    WHERE fate NOT IN ('accepted', 'duplicate')
),
repaired AS (
    SELECT
        employee_id, project_id, date, hours, fate AS reason,
        if(known_employee, employee_id, e.suggested_id) AS repaired_employee_id,
        if(known_project, project_id, p.suggested_id) AS repaired_project_id,
        CASE
            WHEN regexp_full_match(bare_date, '\d\d?\.\d\d?\.[12]\d{3}')
                THEN try_strptime(bare_date, '%d.%m.%Y')
            WHEN regexp_full_match(bare_date, '\d\d?-[A-Za-z]{3,9}-[12]\d{3}')
                THEN try_strptime(bare_date, '%d-%B-%Y')
            WHEN regexp_full_match(bare_date, '[A-Za-z]{3} \d\d?, [12]\d{3}')
                THEN try_strptime(bare_date, '%b %d, %Y')
            ELSE lenient_date
        END::DATE AS repaired_date,
        CASE
            WHEN regexp_full_match(bare_hours, '\d\d?:[0-5]\d')
                THEN (bare_hours[:-4]::INTEGER + bare_hours[-2:]::INTEGER / 60)::DECIMAL(5, 2)
            WHEN regexp_full_match(as_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(as_number AS DECIMAL(5, 2))
        END AS repaired_hours
    FROM rejected
    LEFT JOIN dangling_key_suggestions e ON e.column_name = 'employee_id' AND e.raw_id = employee_id
    LEFT JOIN dangling_key_suggestions p ON p.column_name = 'project_id' AND p.raw_id = project_id
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM fct_timesheets f
        WHERE f.employee_id = repaired_employee_id
            AND f.project_id = repaired_project_id
            AND f.date = repaired_date
    ) AS already_logged,
    count(*) OVER (PARTITION BY repaired_employee_id, repaired_project_id, repaired_date) > 1
        AS clashes
FROM repaired
WHERE repaired_employee_id IS NOT NULL AND repaired_project_id IS NOT NULL
    AND repaired_date IS NOT NULL AND repaired_hours > 0 AND repaired_hours <= 24
