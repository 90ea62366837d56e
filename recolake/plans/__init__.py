"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns its main result. Jobs that write output also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
