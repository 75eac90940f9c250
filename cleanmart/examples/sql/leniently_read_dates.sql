SELECT t.*, lenient_date FROM timesheets t JOIN date_readings ON text IS NOT DISTINCT FROM date
