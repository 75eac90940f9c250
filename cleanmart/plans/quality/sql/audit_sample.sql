SELECT
    project_id,
    quarter,
    row_number() OVER (stratum ORDER BY timesheet_id, hours)::INTEGER AS pick,
    timesheet_id, employee_id, date, hours,
    count(*) OVER stratum AS stratum_rows
FROM (SELECT *, date_trunc('quarter', date)::DATE AS quarter FROM fct_timesheets)
WINDOW stratum AS (PARTITION BY project_id, quarter)
QUALIFY pick <= 3
