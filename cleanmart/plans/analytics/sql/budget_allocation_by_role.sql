WITH weighed AS (
    SELECT
        project_id, employee_role AS role, sum(hours) AS total_hours,
        (project_budget * 100)::HUGEINT AS cents,
        (sum(hours) * 100)::HUGEINT AS part,
        (sum(sum(hours)) OVER (PARTITION BY project_id) * 100)::HUGEINT AS whole
    FROM fct_timesheets
    GROUP BY project_id, employee_role, project_budget
),
floored AS (
    SELECT
        *,
        cents * part // whole AS floor_cents,
        row_number() OVER (
            PARTITION BY project_id ORDER BY cents * part % whole DESC, role NULLS LAST
        ) AS turn
    FROM weighed
)
SELECT
    project_id,
    role,
    total_hours::DECIMAL(18, 2) AS total_hours,
    (
        (floor_cents + (turn <= cents - sum(floor_cents) OVER (PARTITION BY project_id))::INTEGER)
        ::DECIMAL(18, 0) * 0.01
    )::DECIMAL(12, 2) AS allocated_budget
FROM floored
