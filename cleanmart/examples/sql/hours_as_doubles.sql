SELECT t.*, unrounded FROM timesheets t JOIN number_readings ON text IS NOT DISTINCT FROM hours
