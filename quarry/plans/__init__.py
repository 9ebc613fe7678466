"""Jobs over the exam, payment, text, graph, rating and film-question tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables as ``<name>.parquet``.  Jobs whose result SQL can
state exactly carry that SQL as a module constant named for what it
computes; the tests run it on DuckDB over the same tables and compare.
"""
