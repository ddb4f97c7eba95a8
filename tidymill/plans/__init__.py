"""Data pipelines, with one package per domain.

In addition to its DataFrame-to-DataFrame transformations, each package contains:

* ``jobs``: entry points that take paths or table names, write the outputs and return a summary;
* ``queries``: functions that take ``(spark, folder)`` and return one result from a folder of raw
  Parquet tables;
* ``duckdb_sql``: independent SQL reference implementations that the tests compare against.
"""
