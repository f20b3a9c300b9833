"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the Parquet tables listed in ``placecast.sources.tables``. Each ``*_sql`` module
reimplements the corresponding module's queries in DuckDB SQL, which the tests use as an independent reference.
"""
