"""Unnest the feed using schema inference, for entities and fields that have no declared schema."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    inline,
    lit,
    lower,
    map_filter,
    row_number,
    schema_of_variant,
    when,
)

from grandstand.functions.json_values import Field, parse_objects
from grandstand.operators.profiling import column_profile
from grandstand.operators.reshape import union_by_name
from grandstand.plans.feed import (
    list_feed_entities,
    filter_dated_deliveries,
    extract_untyped_records,
)
from grandstand.sources.parallel import for_each_table
from grandstand.sources.schemas import quote_identifier
from grandstand.sources.tables import (
    read_with_inferred_schemas,
    repartition_for_parsing,
    store,
    table_path,
)
from grandstand.sources.workspace import new_temp_path

# Per-entity column limit. Rarer fields beyond it are treated as data, not schema, and go in the OTHER_FIELDS map.
MAX_COLUMNS = 500
OTHER_FIELDS = "other_fields"
# A double represents every integer up to this magnitude exactly; larger ones may lose precision.
_MAX_EXACT_DOUBLE_INT = 2**53

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?"
_TEMPORAL_PATTERNS = {
    "date": rf"\A{_DATE_PATTERN}\z",
    "timestamp_ntz": rf"\A{_DATE_PATTERN}{_UTC_TIME_PATTERN}\z",
}


def _infer_text_type(text: Column) -> Column:
    """Classify a string value as date, timestamp_ntz or string."""
    temporal_types = [
        when(text.rlike(pattern) & text.try_cast(data_type).isNotNull(), data_type)
        for data_type, pattern in _TEMPORAL_PATTERNS.items()
    ]
    return coalesce(*temporal_types, lit("string"))


def _infer_lossless_type(variant_type: Column) -> Column:
    """Map a VARIANT type to a Spark type that can hold all its values, or to null for a JSON null."""
    is_oversized_integer = variant_type.rlike(r"\ADECIMAL\((19|[23][0-9]),0\)")
    return (
        when(variant_type.isin("BIGINT", "BOOLEAN", "DOUBLE"), lower(variant_type))
        .when(variant_type.startswith("DECIMAL") & ~is_oversized_integer, "double")
        .when(variant_type != "VOID", "string")
    )


def _common_type(types: Collection[str]) -> str:
    if set(types) == {"bigint", "double"}:
        return "double"
    base_types = {data_type.removeprefix("wide ") for data_type in types}
    return base_types.pop() if len(base_types) == 1 else "string"


def _unique_column_name(field: str, existing_names: Collection[str]) -> str:
    name = re.sub(r"\W|(?<=[a-z0-9])(?=[A-Z])", "_", field).lower() or "unnamed"
    while name in existing_names or name in ("data_date", OTHER_FIELDS):
        name += "_"
    return name


def infer_fields(
    feed: DataFrame, max_columns: int = MAX_COLUMNS
) -> dict[str, dict[str, Field]]:
    """Infer each entity's schema in one pass over all records. Nested or mixed-type values are kept as strings.

    The ``max_columns`` most frequent fields of an entity get their own columns; any others go in OTHER_FIELDS.
    """
    value = col("value")
    variant_type = col("kind")
    values = extract_untyped_records(feed, "variant").select(
        "entity", explode("record").alias("field", "value")
    )
    exceeds_double_precision = ~value.try_cast("bigint").between(
        -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
    )
    refined_type = when(
        variant_type == "STRING", _infer_text_type(value.cast("string"))
    ).when((variant_type == "BIGINT") & exceeds_double_precision, "wide bigint")
    type_groups = values.withColumn("kind", schema_of_variant(value)).groupBy(
        "entity", "field", variant_type, refined_type.alias("finer")
    )
    observed_types = collect_set(coalesce("finer", _infer_lossless_type(variant_type)))
    field_stats = (
        type_groups.count()
        .groupBy("entity", "field")
        .agg(observed_types, F.sum("count").alias("n_values"))
    )
    rank = row_number().over(
        Window.partitionBy("entity").orderBy(desc("n_values"), "field")
    )
    top_fields = (
        field_stats.withColumn("rank", rank)
        .filter(col("rank") <= max_columns + 1)
        .collect()
    )

    schemas: dict[str, dict[str, Field]] = {
        entity: {} for entity in list_feed_entities(feed)
    }
    for entity, field, types, _, _ in sorted(
        row for row in top_fields if row.rank <= max_columns
    ):
        schemas[entity][_unique_column_name(field, schemas[entity])] = Field(
            field, _common_type(types)
        )
    for row in top_fields:
        if row.rank > max_columns:
            schemas[row.entity][OTHER_FIELDS] = Field("*", "map<string,string>")
    return schemas


def _unnest(feed: DataFrame, entity: str, all_fields: Mapping[str, Field]) -> DataFrame:
    json_column = f"{entity}_json"
    fields = {name: field for name, field in all_fields.items() if name != OTHER_FIELDS}
    paths = [field.path for field in fields.values()]

    def build_struct_ddl(names: Collection[str]) -> str:
        parse_types = (
            "string" if data_type in _TEMPORAL_PATTERNS else data_type
            for _, data_type in fields.values()
        )
        return f"struct<{', '.join(f'{quote_identifier(name)}: {data_type}' for name, data_type in zip(names, parse_types))}>"

    # Rename fields by position, because their source names may differ only in case.
    parsed_arrays = [
        parse_objects(json_column, build_struct_ddl(paths))
        .cast(f"array<{build_struct_ddl(fields)}>")
        .alias("record")
    ]
    columns = [
        col("record")[name].cast(field.data_type).alias(name)
        for name, field in fields.items()
    ]
    if OTHER_FIELDS in all_fields:
        parsed_arrays.append(
            parse_objects(json_column, "map<string, string>").alias("texts")
        )
        columns.append(
            map_filter("texts", lambda path, _: ~path.isin(paths)).alias(OTHER_FIELDS)
        )
    return (
        filter_dated_deliveries(feed)
        .select("data_date", inline(arrays_zip(*parsed_arrays)))
        .select("data_date", *columns)
    )


def feed_unnest_inferred(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Write one table per JSON column, with all observed fields and their inferred types.

    Returns each column of the written tables with its source JSON field, type and value count.
    """
    output_dir = output_dir or new_temp_path(spark, "feed-inferred")
    feed = repartition_for_parsing(
        read_with_inferred_schemas(spark, data_dir, ["daily_feed"])["daily_feed"]
    )
    schemas = infer_fields(feed, max_columns)

    def write_and_profile(entity: str) -> DataFrame:
        fields = schemas[entity]
        table = store(
            _unnest(feed, entity, fields), table_path(f"{output_dir}/inferred", entity)
        )
        source_fields = lit(["feed_date", *(field.path for field in fields.values())])
        source_field = element_at(source_fields, col("position")).alias("field")
        return column_profile(table).select(
            lit(entity).alias("entity"), source_field, "*"
        )

    return union_by_name(for_each_table(spark, schemas, write_and_profile))
