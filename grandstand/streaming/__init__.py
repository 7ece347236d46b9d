"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

Late data is always accepted, so there are no watermarks. When the required state is proportional to the result,
it is kept in Spark's aggregation state. When every input row must be retained, to detect duplicates, apply
corrections or match the other side of a join, one resolved row per key goes to a table partitioned by day instead.
A micro-batch reads only the affected days, and monthly and yearly totals are rolled up from daily totals.

Each job takes ``(spark, data_dir, output_dir, pace)`` and returns its table once the stream has stopped.
"""
