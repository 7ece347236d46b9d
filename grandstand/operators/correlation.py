"""Pearson correlation matrices and time series autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from grandstand.functions.numeric import pearson
from grandstand.operators.reshape import create_label_df


def _correlate(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_complete = isnotnull("a") & isnotnull("b")
    masked = pairs.select(
        *keys, *(when(is_complete, col(column)).alias(column) for column in ("a", "b"))
    )
    return masked.groupBy(*keys).agg(
        count("a").alias("n_pairs"), pearson("a", "b").alias("r")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row (x, y, n_pairs, r) per ordered column pair, using rows where both are non-null."""
    pair_structs = [
        struct(
            lit(x).alias("x"),
            lit(y).alias("y"),
            col(min(x, y)).alias("a"),
            col(max(x, y)).alias("b"),
        )
        for x, y in product(columns, repeat=2)
    ]
    correlations = _correlate(df.select(inline(array(*pair_structs))), ["x", "y"])
    all_pairs = create_label_df(df.sparkSession, "x", columns).select(
        "x", explode(lit(list(columns))).alias("y")
    )
    return all_pairs.join(correlations, ["x", "y"], "left").fillna({"n_pairs": 0})


def autocorrelation(
    df: DataFrame, entity_col: str, date_col: str, value_col: str, max_lag: int
) -> DataFrame:
    """Return one row (entity, lag, n_pairs, r) per entity and lag from 0 through ``max_lag``.

    The input must be unique per entity and date. Lags are row offsets. All lags are computed over one
    window, and the aggregation reuses its partitioning.
    """
    window = Window.partitionBy(entity_col).orderBy(date_col)
    lag_values = array(
        value_col,
        *(F.lag(value_col, lag).over(window) for lag in range(1, max_lag + 1)),
    )
    lagged = df.select(
        entity_col, col(value_col).alias("a"), lag_values.alias("earlier")
    )
    return _correlate(
        lagged.select(entity_col, "a", posexplode_outer("earlier").alias("lag", "b")),
        [entity_col, "lag"],
    )
