"""Profile the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grandstand.operators.profiling import column_profile, preview_rows
from grandstand.operators.reshape import union_by_name
from grandstand.sources.schemas import DAILY_TABLES, DIMENSION_TABLES
from grandstand.sources.tables import read_with_inferred_schemas, store
from grandstand.sources.workspace import new_temp_path

PREVIEW_ROWS = 5


def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each input table's rows and each column's values; also write column types and a short preview."""
    output_dir = output_dir or new_temp_path(spark, "profile")
    tables = read_with_inferred_schemas(
        spark, data_dir, DIMENSION_TABLES + DAILY_TABLES
    )
    labelled_tables = [
        (lit(name).alias("table_name"), table) for name, table in tables.items()
    ]
    previews = union_by_name(
        preview_rows(table, PREVIEW_ROWS).select(label, "*")
        for label, table in labelled_tables
    )
    profiles = union_by_name(
        column_profile(table).select(label, "*") for label, table in labelled_tables
    )
    store(previews, f"{output_dir}/profile/previews")
    return store(profiles, f"{output_dir}/profile/columns").drop("data_type")
