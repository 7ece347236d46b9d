"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers a group's distinct values in one task, so it is used only for groups with a
small distinct count. Larger groups use iterative histogram refinement: for each target rank, find the bin
that contains it, build a histogram of that bin, and repeat until a single value remains. Histograms have
a fixed size and are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    try_divide,
)

from grandstand.operators.aggregates import group_by_non_null_keys
from grandstand.operators.joins import broadcast_if_small
from grandstand.sources.workspace import materialize

FIVE_NUMBER_SUMMARY = {
    "min_value": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}
VALUES_PER_TASK = 200_000
HISTOGRAM_BINS = 4096


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Materialize the frequency table (keys, value, weight) of a column of finite numbers, excluding nulls."""
    values = df.select(*keys, col(value_col).cast("double").alias("value"))
    return materialize(
        group_by_non_null_keys(values, *keys, "value").agg(count("*").alias("weight"))
    )


def summarize_distribution(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute n_values, mean_value and the named quantiles for each group of a ``value_counts`` table.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values.
    """
    keys = list(keys)
    stats = [
        count("*").alias("n_distinct"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    large_groups = (
        counts.groupBy(*keys)
        .agg(*_count_and_mean_aggs(), *stats)
        .filter(col("n_distinct") > values_per_task)
    )
    n_large_groups = large_groups.count()
    if not n_large_groups:
        return _summarize_in_tasks(counts, keys, quantiles)
    large_groups = materialize(large_groups)
    small_group_counts = counts.join(
        broadcast_if_small(large_groups, n_large_groups), keys, "left_anti"
    )
    large_group_summary = _summarize_by_histograms(
        counts, large_groups, keys, quantiles
    )
    return _summarize_in_tasks(small_group_counts, keys, quantiles).unionByName(
        large_group_summary
    )


def _count_and_mean_aggs() -> list[Column]:
    n_values = F.sum("weight")
    return [
        n_values.alias("n_values"),
        (F.sum(col("value") * col("weight")) / n_values).alias("mean_value"),
    ]


def _summarize_in_tasks(
    counts: DataFrame, keys: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    quantile_values = percentile("value", list(quantiles.values()), col("weight"))
    quantile_aggs = (
        quantile_values[index].alias(name) for index, name in enumerate(quantiles)
    )
    return counts.groupBy(*keys).agg(*_count_and_mean_aggs(), *quantile_aggs)


def _summarize_by_histograms(
    counts: DataFrame,
    groups: DataFrame,
    keys: list[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    positions = {
        name: (col("n_values") - 1) * probability
        for name, probability in quantiles.items()
    }
    ranks = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )
    # Invariant: the value at each rank lies in [low, high], and n_below values are less than low.
    search_ranges = groups.select(
        *keys,
        explode(array_distinct(ranks)).alias("rank"),
        "low",
        "high",
        lit(0).cast("bigint").alias("n_below"),
    )
    while not search_ranges.filter(col("low") < col("high")).isEmpty():
        search_ranges = materialize(_narrow_search_ranges(counts, search_ranges, keys))

    def interpolate(position: Column) -> Column:
        rank_weight = greatest(1 - F.abs(col("rank") - position), lit(0.0))
        return F.sum(col("low") * rank_weight)

    rank_values = search_ranges.join(
        groups.select(*keys, "n_values", "mean_value"), keys
    )
    quantile_aggs = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return rank_values.groupBy(*keys, "n_values", "mean_value").agg(*quantile_aggs)


def _narrow_search_ranges(
    counts: DataFrame, search_ranges: DataFrame, keys: list[str]
) -> DataFrame:
    """Narrow each search range to the histogram bin that contains its target rank."""
    value = col("value")
    low = col("low")
    high = col("high")
    distinct_ranges = materialize(search_ranges.select(*keys, "low", "high").distinct())
    histograms = (
        counts.join(broadcast_if_small(distinct_ranges, distinct_ranges.count()), keys)
        .filter(value.between(low, high))
        .groupBy(
            *keys,
            "low",
            floor(try_divide(value - low, high - low) * HISTOGRAM_BINS).alias("slice"),
        )
        .agg(
            F.sum("weight").alias("n_inside"),
            F.min(value).alias("slice_low"),
            F.max(value).alias("slice_high"),
        )
        .withColumn(
            "n_through",
            F.sum("n_inside").over(Window.partitionBy(*keys, "low").orderBy("slice")),
        )
    )
    bin_end_rank = col("n_below") + col("n_through")
    bin_start_rank = bin_end_rank - col("n_inside")
    return (
        search_ranges.join(histograms, [*keys, "low"])
        .filter((bin_start_rank <= col("rank")) & (col("rank") < bin_end_rank))
        .select(
            *keys, "rank", "slice_low", "slice_high", bin_start_rank.alias("n_below")
        )
        .withColumnsRenamed({"slice_low": "low", "slice_high": "high"})
    )
