"""The marketplace's queries and jobs, composed from operators and functions.

A *query* is a function ``(spark, source) -> DataFrame``. A *job* (``run_*``) publishes its results
to a table store. A query that wraps a job runs it against a scratch store and returns its main
table.
"""
