"""Batch jobs. Each reads a data directory, composes library functions and returns a DataFrame.

Every job can be called as ``job(spark, data_dir)``. Jobs that persist tables, reports or models
also accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
