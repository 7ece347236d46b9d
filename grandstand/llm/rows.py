"""Helpers for passing input rows through an operator, regardless of column name collisions or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def text_key() -> Column:
    """Build a non-null join key from doc_id and a text hash, which distinguishes texts that share an id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("text_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``pack_row`` struct, adding the result columns or overwriting columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
