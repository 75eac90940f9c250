"""Data quality jobs that report which records were dropped, why, and what to fix first."""
