"""DataFrame plans for the datasets and reports.

Functions that take DataFrames are reusable transformations. Functions that take ``(spark, data_dir)`` are the
named reports, which read their tables from a data directory.
"""
