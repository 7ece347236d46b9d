"""Load CSV files into typed catalog tables.

In the catalog, dimensions are named ``dim_<table>`` and the feed's entities ``daily_<entity>``, so that an
entity can never overwrite a dimension of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from grandstand.operators.profiling import column_profile
from grandstand.operators.reshape import union_by_name
from grandstand.plans.feed import (
    corrected_table,
    find_delivery_errors,
    entity_table,
    parse_deliveries,
)
from grandstand.sources.csv_files import (
    DECIMAL_NUMBER,
    read_csv_by_name,
    read_csv_inferred,
    write_csv,
)
from grandstand.sources.parallel import for_each_table
from grandstand.sources.schemas import (
    DIMENSION_TABLES,
    FEED_ENTITIES,
    TABLE_SCHEMAS,
    quote_identifier,
)
from grandstand.sources.tables import (
    publish_table,
    read_json_table,
    read_table,
    repartition_for_parsing,
    store,
    table_path,
)
from grandstand.sources.workspace import new_temp_path, materialize_columns


def load_dimensions(
    spark: SparkSession,
    csv_dir: str,
    tables_dir: str,
    names: Iterable[str] = DIMENSION_TABLES,
    rename: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load each ``<name>.csv`` in ``csv_dir``, overwriting the corresponding table.

    Seasons, teams and players have declared schemas. Types are inferred for any other columns and dimensions.
    """

    def load_dimension(name: str) -> DataFrame:
        if name not in DIMENSION_TABLES:
            return _load_undeclared_dimension(spark, csv_dir, tables_dir, name)
        key, *_ = TABLE_SCHEMAS[name]
        df = read_csv_by_name(
            spark, f"{csv_dir}/{name}.csv", TABLE_SCHEMAS[name], key, rename
        )
        return publish_table(df, f"dim_{name}", table_path(tables_dir, name))

    return {name: load_dimension(name) for name in names}


def _load_undeclared_dimension(
    spark: SparkSession, csv_dir: str, tables_dir: str, name: str
) -> DataFrame:
    """Load a dimension with an inferred schema.

    Its directory also gets the ``dim_`` prefix, since a name such as awards can collide with a feed entity.
    """
    table_name = "dim_" + re.sub(r"[^0-9A-Za-z]", "_", name)
    return publish_table(
        read_csv_inferred(spark, f"{csv_dir}/{name}.csv"),
        table_name,
        table_path(tables_dir, table_name),
    )


def read_feed_csv(
    spark: SparkSession, csv_dir: str, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``daily_feed.csv`` once and materialize it in columnar form, so each entity scans only its own records.

    Rows without a delivery ID, as in a file with only the date and JSON columns, get a generated one.
    """
    deliveries = read_csv_by_name(
        spark,
        f"{csv_dir}/daily_feed.csv",
        TABLE_SCHEMAS["daily_feed"],
        "feed_date",
        rename,
    )
    deliveries_with_ids = deliveries.withColumn(
        "delivery_id", coalesce("delivery_id", monotonically_increasing_id())
    )
    return materialize_columns(
        parse_deliveries(repartition_for_parsing(deliveries_with_ids))
    )


def load_feed(
    feed: DataFrame,
    tables_dir: str,
    unnest: Callable[[DataFrame, str], DataFrame] = entity_table,
) -> dict[str, DataFrame]:
    """Split the feed into one typed table per entity, overwriting those tables, and quarantine invalid data."""
    store(find_delivery_errors(feed), f"{tables_dir}/quarantine")

    def publish_entity(entity: str) -> DataFrame:
        return publish_table(
            unnest(feed, entity), f"daily_{entity}", table_path(tables_dir, entity)
        )

    return dict(
        zip(
            FEED_ENTITIES,
            for_each_table(feed.sparkSession, FEED_ENTITIES, publish_entity),
        )
    )


def describe_days(entity_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count records and distinct players, teams and games per entity and day."""
    id_columns = {"n_players": "player_id", "n_teams": "team_id", "n_games": "game_pk"}

    def select_ids(entity: str, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None).cast("bigint")
            for name in id_columns.values()
            if name not in df.columns
        }
        return df.withColumns(missing_columns).select(
            lit(entity).alias("entity"), "data_date", *id_columns.values()
        )

    records = union_by_name(
        select_ids(entity, df) for entity, df in entity_tables.items()
    )
    distinct_counts = (
        count_distinct(column).alias(name) for name, column in id_columns.items()
    )
    return records.groupBy("entity", "data_date").agg(
        count("*").alias("n_records"), *distinct_counts
    )


def csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rename: Mapping[str, str] | None = None,
    dimensions: Sequence[str] = DIMENSION_TABLES,
) -> DataFrame:
    """Load the dimension and feed CSV files into a data directory that the reports can read.

    Redelivered or corrected records are deduplicated to their latest version. Dimensions keep all their columns.
    """
    load_dimensions(spark, data_dir, output_dir, dimensions, rename)
    return describe_days(
        load_feed(read_feed_csv(spark, data_dir, rename), output_dir, corrected_table)
    )


def daily_feed_unnest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feed as CSV, load it into one table per entity, and return daily counts."""
    output_dir = output_dir or new_temp_path(spark, "feed-unnest")
    write_csv(
        read_json_table(spark, data_dir, "daily_feed"),
        f"{output_dir}/csv/daily_feed.csv",
    )
    return describe_days(
        load_feed(read_feed_csv(spark, f"{output_dir}/csv"), f"{output_dir}/daily")
    )


def dimension_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export seasons, teams and players as CSV, load them as catalog tables, and return the loaded players."""
    output_dir = output_dir or new_temp_path(spark, "dimensions")
    for name in DIMENSION_TABLES:
        write_csv(read_table(spark, data_dir, name), f"{output_dir}/csv/{name}.csv")
    return load_dimensions(spark, f"{output_dir}/csv", f"{output_dir}/dimensions")[
        "players"
    ]


def _describe_columns(table: DataFrame) -> DataFrame:
    string_values = array(
        *(col(quote_identifier(name)).cast("string") for name in table.columns)
    )
    distinct_values = table.select(
        posexplode(string_values).alias("index", "text")
    ).distinct()
    column_stats = distinct_values.groupBy((col("index") + 1).alias("position")).agg(
        count("text").alias("n_distinct"),
        bool_and(col("text").rlike(DECIMAL_NUMBER)).alias("is_number"),
    )
    profile = (
        column_profile(table)
        .join(column_stats, "position", "left")
        .fillna({"n_distinct": 0, "is_number": False})
    )
    return profile.select(
        "column_name",
        "position",
        "n_rows",
        "n_filled",
        "n_distinct",
        "is_number",
        "data_type",
    )


def dimension_files_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = DIMENSION_TABLES,
) -> DataFrame:
    """Load the named CSV files as catalog tables with inferred schemas, and profile every column.

    A column of decimal numbers gets a numeric type; it stays a string only if a value needs more than 38 digits.
    """
    output_dir = output_dir or new_temp_path(spark, "dimension-files")

    def load_and_profile(name: str) -> DataFrame:
        table = _load_undeclared_dimension(spark, data_dir, output_dir, name)
        return _describe_columns(table).select(lit(name).alias("table_name"), "*")

    return union_by_name(for_each_table(spark, dimensions, load_and_profile))


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's invalid dates and JSON payloads to a quarantine table, and return the errors with reasons."""
    output_dir = output_dir or new_temp_path(spark, "quarantine")
    errors = find_delivery_errors(read_json_table(spark, data_dir, "daily_feed"))
    return store(errors, f"{output_dir}/quarantine").drop("raw_value")
