"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write data also take ``output_dir``, the database directory to commit to, which may be
the same as ``data_dir``. If it is omitted, the job is a dry run: it commits to a new directory
under ``spark.checkpoint.dir`` and leaves ``data_dir`` unchanged.
"""
