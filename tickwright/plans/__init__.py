"""Predefined queries over a directory of tables; each takes ``(spark, data_dir)``.

Queries that write tables or models use a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
