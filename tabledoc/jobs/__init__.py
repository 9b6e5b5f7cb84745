"""Built-in jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept
``database_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``<JOB>_SQL`` constant next to a job is its DuckDB reference query; the tests compare their results.
"""
