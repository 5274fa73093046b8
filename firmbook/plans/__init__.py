"""Batch jobs, organized by topic.

Each topic's modules work on DataFrames, registries and stores. Its ``queries`` module runs them on
a data folder, with functions of the form ``query(spark, folder)``.
"""
