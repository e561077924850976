"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the output path, call
the underlying job in :mod:`riskloom.plans` or :mod:`riskloom.streaming`. The ``*_sql`` modules provide
reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""
