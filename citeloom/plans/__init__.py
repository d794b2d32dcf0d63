"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output also take ``output_dir``, which defaults to a new scratch folder. The ``*_sql`` modules
contain equivalent DuckDB SQL, which the tests use as a reference.
"""
