"""Ready-made reports over the district health survey tables.

Each report is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and binds the generic operators to the
survey's columns, thresholds and labels.  Reports whose result can be stated
in SQL carry that SQL as a module constant named ``<REPORT>_SQL``; the tests
run it on DuckDB over the same tables and compare.
"""
