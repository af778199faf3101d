"""Batch jobs. Each module lists its jobs in ``__all__``.

A job takes a SparkSession and the input table directory and returns its result. Jobs that write files
also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Arguments ending in ``_file`` or ``_files`` specify text files to read instead of a table.
"""
