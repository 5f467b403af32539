"""Job entry points: each ``query(spark, folder)`` reads the input tables in ``folder`` and returns a DataFrame.

These functions use the default settings. Queries that write tables, files or reports put them in a new
subfolder of the session's shared folder; use ``clickmill.plans`` to customize the output location or settings.

Each module has a companion ``<module>_sql`` with DuckDB reference SQL for its deterministic results, written
independently of the Spark code. The tests compare each query's output with that of its reference SQL.
"""
