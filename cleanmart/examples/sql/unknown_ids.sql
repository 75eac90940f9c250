SELECT *, count(*) AS n_records FROM check_relationships GROUP BY ALL
