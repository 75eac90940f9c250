WITH counted (model, layer, needs_fact_key, n) AS (
    SELECT 'stg_projects', 'staging', false, count(*) FROM stg_projects
    UNION ALL SELECT 'stg_employees', 'staging', false, count(*) FROM stg_employees
    UNION ALL SELECT 'stg_timesheets', 'staging', false, count(*) FROM stg_timesheets
    UNION ALL SELECT 'int_timesheets_validated', 'intermediate', false, count(*)
        FROM int_timesheets_validated
    UNION ALL SELECT 'dim_projects', 'marts', false, count(*) FROM dim_projects
    UNION ALL SELECT 'dim_employees', 'marts', false, count(*) FROM dim_employees
    UNION ALL SELECT 'fct_timesheets', 'marts', true, count(*) FROM fct_timesheets
    UNION ALL SELECT 'agg_hours_per_project', 'marts', true, count(*) FROM agg_hours_per_project
    UNION ALL SELECT 'agg_hours_per_project_monthly', 'marts', true, count(*)
        FROM agg_hours_per_project_monthly
    UNION ALL SELECT 'rpt_project_economics', 'marts', true, count(*) FROM rpt_project_economics
),
judged AS (
    SELECT
        *,
        NOT needs_fact_key
        OR (SELECT count(*) = count(DISTINCT timesheet_id) FROM fct_timesheets) AS built
    FROM counted
)
SELECT
    model,
    layer,
    if(layer = 'staging', 'view', 'table') AS materialized,
    CASE WHEN built THEN 'built' WHEN model = 'fct_timesheets' THEN 'failed' ELSE 'skipped' END
        AS status,
    CASE WHEN built THEN n END AS row_count
FROM judged
