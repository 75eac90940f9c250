"""Project, employee and staffing network reports built on validated timesheet entries."""
