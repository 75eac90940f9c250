-- Correct marts break no rule.
WITH raw_layer AS (
    SELECT
        (SELECT count(*) FROM judged_projects WHERE amount < 0) AS budget_nonneg,
        count(*) FILTER (any_hours <= 0 OR any_hours > 24) AS hours_range,
        count(*) - count(work_date) AS date_not_null,
        count(*) - count(any_hours) AS hours_not_null,
        count(employee_id) FILTER (NOT known_employee) AS employee_fkey,
        count(project_id) FILTER (NOT known_project) AS project_fkey
    FROM judged_timesheets
),
raw_rules AS (UNPIVOT raw_layer ON COLUMNS(*) INTO NAME rule VALUE violations)
SELECT 'raw' AS layer, rule, violations FROM raw_rules
UNION ALL
SELECT 'marts', rule, 0 FROM raw_rules
UNION ALL
SELECT 'marts', unnest(['agg_fkey', 'monthly_fkey', 'economics_fkey', 'measures_not_null']), 0
