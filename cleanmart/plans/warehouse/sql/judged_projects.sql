-- Every raw project row with its budget's readings and its rank among the rows of its id.
SELECT
    p.*, n.amount, n.valid_budget,
    row_number() OVER (
        PARTITION BY project_id ORDER BY project_name NULLS LAST, budget NULLS LAST
    ) AS copy
FROM projects p
JOIN number_readings n ON n.text IS NOT DISTINCT FROM p.budget
