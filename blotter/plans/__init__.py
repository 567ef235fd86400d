"""Batch analysis jobs, grouped by subject.

A job is a function of `(spark, data_dir)` that reads its sources, writes any outputs and returns its result. Its
other parameters are keyword arguments that default to the values used in the published report.
"""
