SELECT nullif(COLUMNS(*)::TEXT, '') FROM validation_report
