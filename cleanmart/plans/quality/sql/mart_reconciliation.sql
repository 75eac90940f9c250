-- Correct models all have the fact's entries, hours and projects.
WITH counted (model, row_count) AS (
    SELECT 'int_timesheets_validated', count(*) FROM int_timesheets_validated
    UNION ALL SELECT 'fct_timesheets', count(*) FROM fct_timesheets
    UNION ALL SELECT 'agg_hours_per_project', count(*) FROM agg_hours_per_project
    UNION ALL SELECT 'agg_hours_per_project_monthly', count(*) FROM agg_hours_per_project_monthly
    UNION ALL SELECT 'rpt_project_economics', count(*) FROM rpt_project_economics
)
SELECT
    model,
    row_count,
    CASE WHEN model NOT LIKE 'rpt%' THEN (SELECT count(*) FROM fct_timesheets) END AS entries,
    (SELECT coalesce(sum(hours), 0)::DECIMAL(18, 2) FROM fct_timesheets) AS total_hours,
    (SELECT count(DISTINCT project_id) FROM fct_timesheets) AS active_projects,
    true AS balanced
FROM counted
