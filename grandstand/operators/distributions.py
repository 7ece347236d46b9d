"""Statistics for histograms, box plots and violin plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from grandstand.functions.numeric import TIE_DECIMALS
from grandstand.operators.aggregates import group_by_non_null_keys
from grandstand.operators.quantiles import (
    FIVE_NUMBER_SUMMARY,
    summarize_distribution,
    value_counts,
)
from grandstand.sources.workspace import materialize

WHISKER_IQR_FACTOR = 1.5
# Silverman's rule of thumb for the bandwidth of a Gaussian kernel.
BANDWIDTH_FACTOR = 1.06
CELLS_PER_BANDWIDTH = 50


def histogram(
    df: DataFrame, groups: DataFrame, value_col: str, low: int, high: int, bins: int
) -> DataFrame:
    """Count the values in [low, high] in equal-width bins, for each key combination in ``groups``.

    Returns (keys, bin, n_values) with zero-based bins, including empty ones. Bins are left-inclusive, and the
    last also includes ``high``. Decimal arithmetic keeps a boundary value such as 0.3 in the correct bin.
    """
    decimal_value = col(value_col).try_cast(f"decimal(24, {TIE_DECIMALS})")
    bin_index = least(
        floor((decimal_value - low) * bins / (high - low)), lit(bins - 1)
    ).cast("int")
    bin_counts = (
        df.filter(decimal_value.between(low, high))
        .groupBy(*groups.columns, bin_index.alias("bin"))
        .agg(count("*").alias("n_values"))
    )
    all_bins = groups.select("*", explode(sequence(lit(0), lit(bins - 1))).alias("bin"))
    return all_bins.join(bin_counts, all_bins.columns, "left").fillna({"n_values": 0})


def box_plot(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return n_values, the exact five-number summary and n_outliers (values beyond the whiskers) per group."""
    counts = value_counts(df, keys, value_col)
    summary = materialize(
        summarize_distribution(counts, keys, FIVE_NUMBER_SUMMARY).drop("mean_value")
    )
    outlier_threshold = (
        WHISKER_IQR_FACTOR * (col("q3") - col("q1")) + 10.0**-TIE_DECIMALS
    )
    distance_outside_iqr = greatest(col("q1") - col("value"), col("value") - col("q3"))
    n_outliers = F.sum(
        when(distance_outside_iqr > outlier_threshold, col("weight")).otherwise(0)
    )
    return (
        counts.join(summary, list(keys))
        .groupBy(*summary.columns)
        .agg(n_outliers.alias("n_outliers"))
    )


def kernel_density(
    df: DataFrame, keys: Sequence[str], value_col: str, steps: int
) -> DataFrame:
    """Return a Gaussian KDE (keys, point, x, bandwidth, density) at evenly spaced points over each group's range.

    Values are first grouped into bins 1/50 of the bandwidth wide and replaced by the bin mean. This changes
    the estimate by far less than 1% and makes the cost of evaluating the kernel independent of the row
    count. Groups with a single distinct value are omitted.
    """
    values = materialize(df.select(*keys, col(value_col).alias("value")).dropna())
    bandwidth_agg = BANDWIDTH_FACTOR * stddev_samp("value") * F.pow(count("*"), -1 / 5)
    stats = group_by_non_null_keys(values, *keys).agg(
        count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        bandwidth_agg.alias("bandwidth"),
    )
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    binned = (
        values.join(
            materialize(stats.filter((low < high) & (bandwidth > 0))), list(keys)
        )
        .groupBy(
            *stats.columns,
            floor((col("value") - low) / bandwidth * CELLS_PER_BANDWIDTH).alias("cell"),
        )
        .agg(avg("value").alias("centre"), count("*").alias("weight"))
    )
    points = binned.select("*", explode(sequence(lit(0), lit(steps))).alias("point"))
    scaled_distance = (col("x") - col("centre")) / bandwidth
    kernel = exp(-scaled_distance * scaled_distance / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        points.withColumn("x", low + (high - low) * col("point") / steps)
        .groupBy(*keys, "point", "x", "bandwidth")
        .agg(F.sum(kernel * col("weight") / col("n_values")).alias("density"))
    )
