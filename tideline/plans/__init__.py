"""Jobs for the profile lakehouse, organized by subject area.

Each area has a `queries` module whose functions take `(spark, data_dir)`, run one job over the
Parquet tables in that directory and return its result. Input tables are never modified.

A job that writes tables stores them and its checkpoints in its own `root` directory. Rerunning it
with the same `root` resumes where it stopped. Without a `root`, it starts from scratch in a new
directory under `spark.checkpoint.dir`.
"""
