"""Entry points that run each job and analysis against a directory of extracts.

Each function takes `(spark, data_dir)` and returns a DataFrame. Jobs that write create a new lake
under `spark.checkpoint.dir` and report on the persisted output. Additional arguments set the as-of
and cutoff times; their defaults match the March 2025 extracts.

Queries that can be expressed in plain SQL have a DuckDB equivalent in `sql/<function name>.sql`.
"""
