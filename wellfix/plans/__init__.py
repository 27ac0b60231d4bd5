"""Batch jobs.

Each job is a function that takes a Spark session, the input table directory and job parameters as
keyword arguments, and returns a DataFrame. Jobs that persist data accept a `warehouse` and default
to a new scratch warehouse.
"""
