"""Predefined queries over a folder of the standard tables. Each takes ``(spark, data_dir)``.

A query that wraps a job runs it in a new scratch folder and returns its output. Each query whose result
can be specified exactly has an adjacent ``.sql`` file of the same name with the equivalent DuckDB query.
"""
