"""Predefined queries over a directory of telemetry tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Where a query can be
expressed in plain SQL, a constant named ``<FUNCTION>_SQL`` holds its DuckDB reference query. The
reference SQL favours brevity over scalability; the tests compare each query's result against it.
"""
