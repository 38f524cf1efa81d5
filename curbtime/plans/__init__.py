"""Predefined jobs that run on a folder of exported tables. Each takes `(spark, folder)`.

For a job that needs only loaded trips and zones, the folder may also be the root of a warehouse.

The folder is never modified. Jobs write any tables or models to `workspace`, which defaults to a
new folder under `spark.checkpoint.dir` that exists for the lifetime of the application.

Where a job can be expressed in SQL, an adjacent `*_SQL` constant holds a DuckDB reference query,
written directly from the definitions and independent of the job's algorithm. Tests compare the two.
"""
