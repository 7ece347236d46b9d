"""Grouping helpers that use map-side partial aggregation, so each task shuffles only one row per hot key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, max_by, struct

from grandstand.operators.copies import count_copies


def group_by_non_null_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, dropping rows where any key is null."""
    return df.dropna(subset=list(keys)).groupBy(*keys)


def group_by_each(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    value_type: str,
) -> GroupedData:
    """Group by each column independently in a single pass.

    The grouping keys are (column name, non-null value) pairs, with values cast to ``value_type``.
    """
    pairs = [
        struct(
            lit(column).alias(name_col), col(column).cast(value_type).alias(value_col)
        )
        for column in columns
    ]
    return group_by_non_null_keys(
        df.select("*", inline(array(*pairs))), name_col, value_col
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Iterable[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` with nulls treated as oldest.

    Each named aggregate is computed over all rows for the key and replaces any column with the same name.
    """
    payload = struct(*(name for name in df.columns if name not in (*keys, *aggregates)))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*version_cols)).alias("latest"), *agg_exprs
    )
    return latest_df.select(*keys, "latest.*", *aggregates)


def nulls_last(*columns: Column | str) -> Column:
    """Build a struct sort key that contains the columns and sorts them in ascending order with nulls last."""
    return struct(*(field for column in columns for field in (isnull(column), column)))


def distinct_days(df: DataFrame, date_col: Column | str) -> set[dt.date]:
    """Collect the distinct non-null dates for file and partition pruning. Safe because dates have low cardinality."""
    return {row[0] for row in df.select(date_col).dropna().distinct().collect()}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in multiple rows, with their row count and number of distinct versions."""
    versions_by_key = count_copies(df).groupBy(*keys)
    return versions_by_key.agg(
        F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions")
    ).filter("n_rows > 1")
