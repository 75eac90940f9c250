"""Batch jobs for the timesheet warehouse.

A job is a function ``job(spark, input_dir)`` that returns a DataFrame. Jobs that write tables also
take a ``warehouse_dir``; if it is omitted, they write to scratch space as a dry run.
"""
