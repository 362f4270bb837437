"""Predefined queries: functions of ``(spark, data_dir)`` over the tables in one data directory.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the job's
output, so input tables are never modified. ``queries/sql`` contains plain SQL equivalents for most
queries.
"""
