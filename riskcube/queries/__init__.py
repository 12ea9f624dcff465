"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables declared in :mod:`riskcube.sources.tables`. Queries that run a job
write its output to a new scratch folder. Each ``*_SQL`` constant is the DuckDB reference query for
the function above it; the tests compare their results.
"""
