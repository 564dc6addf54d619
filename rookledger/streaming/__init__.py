"""Structured Streaming jobs. Each takes ``(spark, data_dir)`` and returns the table it maintains.

By default, a job processes all available files and stops. Rerunning it with the same ``output_dir``
resumes from its checkpoint. Jobs that read a feed also accept ``every``, a trigger interval in
seconds. When it is set, they poll for new files until interrupted or until their query, listed in
``spark.streams.active``, is stopped.
"""
