"""Lookup joins and helpers for handling skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from grandstand.sources.workspace import session_setting

# A lookup with a few narrow columns takes tens of megabytes at this row count.
BROADCAST_ROWS = 500_000


def enrich(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left join ``lookup`` on ``keys``; a row with multiple matches appears once per match.

    Null keys match only if ``null_safe`` is set. Raises ValueError if both sides share a non-key column
    name, since references to it would be ambiguous.
    """
    ambiguous_cols = (set(df.columns) & set(lookup.columns)) - set(keys)
    if ambiguous_cols:
        raise ValueError(
            f"Both sides have the columns {sorted(ambiguous_cols)}; rename them before the join."
        )
    lookup_keys = {key: f"lookup_{key}" for key in keys}
    equal = equal_null if null_safe else operator.eq
    join_conditions = [
        equal(col(key), col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    return df.join(
        lookup.withColumnsRenamed(lookup_keys), join_conditions, "left"
    ).drop(*lookup_keys.values())


def allow_skew_split(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a potentially skewed DataFrame.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. An aggregate
    already partitioned by the join keys would not be shuffled again, so the hint discards its partitioning.
    """
    return lookup.hint("rebalance")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast highly compressed data whose size it underestimates."""
    return df.hint("merge")


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let actions in this context skip the shuffle when join sides are co-partitioned on a subset of the keys."""
    return session_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow lookup of at most ``n_rows`` rows if it is small; otherwise rebalance it for a skew join."""
    return broadcast(lookup) if n_rows <= BROADCAST_ROWS else allow_skew_split(lookup)


def enrich_salted(
    df: DataFrame, dimension: DataFrame, key: str, n_salts: int
) -> DataFrame:
    """Left join a narrow dimension on a potentially skewed key.

    The dimension is counted and broadcast if small. Otherwise it is replicated ``n_salts`` times and ``df``
    is salted by partition ID, which spreads a hot key across up to ``n_salts`` tasks.
    """
    if dimension.count() <= BROADCAST_ROWS:
        return enrich(df, broadcast(dimension), [key])
    replicated = dimension.withColumn(
        "salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted = df.withColumn("salt", spark_partition_id() % n_salts)
    return enrich(salted, prevent_broadcast(replicated), [key, "salt"]).drop("salt")
