"""Batch jobs and reports.

Each module has DataFrame transformations, which contain the logic, and query entry points taking
`(spark, data_dir)`, which apply them to the stored tables. Queries that write output use a new
directory under `spark.checkpoint.dir`. Each companion `_sql` module has equivalent DuckDB queries
that the tests use as a reference.
"""
