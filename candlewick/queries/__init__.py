"""Predefined reports over a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Datasets are read-only. A report that runs a job does so in a scratch warehouse and returns the job's
output, previewing its effect on a warehouse in the same state as the dataset.
"""
