"""Single-pass column profiling for any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
    xxhash64,
)

from grandstand.functions.numeric import nan_to_null
from grandstand.sources.schemas import quote_identifier

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14


def _columns_with_nan_as_null(df: DataFrame) -> list[Column]:
    columns = [col(quote_identifier(name)) for name in df.columns]
    float_mask = [data_type in ("float", "double") for _, data_type in df.dtypes]
    return [
        nan_to_null(column) if is_float else column
        for column, is_float in zip(columns, float_mask)
    ]


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row (column_name, position, data_type, n_rows, n_filled) per column, treating NaN as null."""
    totals = df.agg(
        count("*").alias("n_rows"),
        array(*map(count, _columns_with_nan_as_null(df))).alias("filled"),
    )
    column_counts = totals.select(
        "n_rows", posexplode_outer("filled").alias("index", "n_filled")
    )
    return column_counts.select(
        get(lit(df.columns), "index").alias("column_name"),
        (col("index") + 1).alias("position"),
        get(lit([data_type for _, data_type in df.dtypes]), "index").alias("data_type"),
        "n_rows",
        "n_filled",
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return one row (column_name, n_filled, n_distinct) per column; the distinct count is approximate."""

    def build_column_stats(name: str, column: Column) -> Column:
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(column).alias("n_filled"),
            least(hll_sketch_estimate(sketch), count(column)).alias("n_distinct"),
        )

    stats = df.agg(
        array(
            *map(build_column_stats, df.columns, _columns_with_nan_as_null(df))
        ).alias("columns")
    )
    return stats.select(inline_outer("columns"))


def preview_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, each serialized as JSON in the row_json column."""
    return df.limit(limit).select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    )
