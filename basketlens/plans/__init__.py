"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)``. Where a query can be expressed in plain SQL, the
equivalent statement is in the adjacent ``*_sql`` module, and the tests run it on DuckDB.
"""
