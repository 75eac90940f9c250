SELECT nullif(COLUMNS(*)::TEXT, '') FROM dim_projects
