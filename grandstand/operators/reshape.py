"""Reshaping transformations that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    posexplode_outer,
    struct,
)

# Placeholder for missing values in the string columns of flat files.
MISSING_TEXT = "N/A"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_label_df(
    spark: SparkSession, output_col: str, labels: Iterable
) -> DataFrame:
    """Create a single-column DataFrame of fixed labels, so reports can include labels that have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(output_col)
    )


def with_expensive_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would parse a document
    several times. Wrapping the expression in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(output_col))


def suffix_columns(df: DataFrame, suffix: str, exclude: Sequence[str]) -> DataFrame:
    """Append a suffix to every column name not in ``exclude``."""
    return df.withColumnsRenamed(
        {name: name + suffix for name in df.columns if name not in exclude}
    )


def pack_struct(df: DataFrame, output_col: str, exclude: Sequence[str]) -> DataFrame:
    """Pack columns into one struct, leaving those in ``exclude`` at the top level."""
    return df.select(
        *exclude,
        struct(*(column for column in df.columns if column not in exclude)).alias(
            output_col
        ),
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each top-level struct column with its fields."""
    return df.select(
        *(
            f"{name}.*" if data_type.startswith("struct") else name
            for name, data_type in df.dtypes
        )
    )


def explode_perspectives(
    df: DataFrame, prefix_map: Mapping[str, str], flag_col: str
) -> DataFrame:
    """Explode each two-party row into one row per party, in a single scan.

    ``prefix_map`` maps the two input column prefixes to their output prefixes in the first party's row; they
    are swapped in the second party's row. ``flag_col`` is 1 for the first party and 0 for the second.
    """
    (first_prefix, own_prefix), (second_prefix, other_prefix) = prefix_map.items()
    attributes = [
        name.removeprefix(first_prefix)
        for name in df.columns
        if name.startswith(first_prefix)
    ]
    shared_cols = [
        name
        for name in df.columns
        if not name.startswith((first_prefix, second_prefix))
    ]

    def build_row(party_prefix: str, counterpart_prefix: str) -> Column:
        return struct(
            lit(int(party_prefix == first_prefix)).alias(flag_col),
            *(
                col(party_prefix + attribute).alias(own_prefix + attribute)
                for attribute in attributes
            ),
            *(
                col(counterpart_prefix + attribute).alias(other_prefix + attribute)
                for attribute in attributes
            ),
        )

    return df.select(
        *shared_cols,
        inline(
            array(
                build_row(first_prefix, second_prefix),
                build_row(second_prefix, first_prefix),
            )
        ),
    )


def explode_keep_empty(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array with 1-based positions. An empty or null array produces one row with position 0."""
    exploded = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded.withColumn(position_col, coalesce(col(position_col) + 1, lit(0)))
