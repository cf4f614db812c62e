"""Expose every job and report as a function of ``(spark, data_dir)`` that reads the tables in one data directory.

Job output is written to a new directory under ``spark.checkpoint.dir``. To set the output directory, the model
or other options, call the job directly. The files in ``sql`` define each query's expected result in DuckDB SQL.
"""
