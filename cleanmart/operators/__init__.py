"""Reusable DataFrame operators with no timesheet-specific logic."""
