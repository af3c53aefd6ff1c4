"""End-to-end queries.

Each public query takes ``(spark, data_dir)`` plus optional parameters,
reads the input tables it needs from ``data_dir`` and returns a lazy
DataFrame.  Where a query's result can be stated in SQL, the module keeps a
DuckDB statement of it beside the code (an ``*_SQL`` constant over views
named like the input tables); the tests compare the two.
"""
