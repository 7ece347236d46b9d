"""Parse and validate the daily feed, where each delivery holds one JSON array of records per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    posexplode,
    struct,
    transform,
    when,
)

from grandstand.functions.calendar import parse_compact_date
from grandstand.functions.json_values import (
    Field,
    allow_duplicate_json_keys,
    parse_objects,
    parse_records,
    record_columns,
)
from grandstand.operators.aggregates import latest_per_key
from grandstand.operators.reshape import with_expensive_column
from grandstand.sources.schemas import FEED_ENTITIES, TABLE_SCHEMAS
from grandstand.sources.tables import read_json_table
from grandstand.sources.workspace import materialize

# Ordering columns for deduplication: among records with the same key, the greatest is the latest correction.
DELIVERY_ORDER = {
    "received_at": "timestamp_ntz",
    "delivery_id": "bigint",
    "position": "int",
}

# The required id column of each entity. Records without it are invalid.
RECORD_KEYS = {
    "engagement": "player_id",
    "games": "game_pk",
    "rosters": "player_id",
    "player_box_scores": "player_id",
    "team_box_scores": "team_id",
    "standings": "team_id",
    "awards": "player_id",
    "events": "game_pk",
}

# The ids that, together with data_date, form the deduplication key. Awards and events are never corrected.
RECORD_SUBJECTS = {
    "engagement": ("player_id",),
    "games": ("game_pk",),
    "rosters": ("player_id", "team_id"),
    "player_box_scores": ("game_pk", "player_id"),
    "team_box_scores": ("game_pk", "team_id"),
    "standings": ("team_id",),
}


def _to_json_field_name(column: str) -> str:
    first, *rest = column.split("_")
    return first + "".join(
        "UTC" if word == "utc" else word.capitalize() for word in rest
    )


def _parse_cell(entity: str) -> Column:
    columns = {
        name: data_type
        for name, data_type in TABLE_SCHEMAS[entity].items()
        if name != "data_date"
    }
    fields = {
        name: Field(_to_json_field_name(name), data_type)
        for name, data_type in columns.items()
    }
    records = parse_records(f"{entity}_json", fields)
    return transform(records, lambda record: struct(*record_columns(record, fields)))


def with_parsed_records(feed: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Add each entity's typed records as ``<entity>_records``, or null if its JSON is null or malformed.

    Loading and quarantining both use this parse result. Entities that are already parsed are skipped.
    """
    for entity in entities:
        if f"{entity}_records" not in feed.columns:
            feed = with_expensive_column(
                allow_duplicate_json_keys(feed),
                f"{entity}_records",
                _parse_cell(entity),
            )
    return feed


def with_data_date(feed: DataFrame) -> DataFrame:
    """Add data_date, parsed from feed_date, or null if feed_date is not a valid date."""
    return feed.withColumn("data_date", parse_compact_date(col("feed_date")))


def filter_dated_deliveries(feed: DataFrame) -> DataFrame:
    """Add data_date and keep only the deliveries with a valid date."""
    return with_data_date(feed).filter(isnotnull("data_date"))


def extract_entity_records(feed: DataFrame, entity: str) -> DataFrame:
    """Explode an entity's parsed records into rows, with data_date (null if invalid) and the delivery order columns."""
    records = posexplode(f"{entity}_records").alias("position", "record")
    exploded = with_parsed_records(with_data_date(feed), [entity]).select(
        "data_date", "received_at", "delivery_id", records
    )
    return exploded.select("data_date", "record.*", *DELIVERY_ORDER)


def entity_table(feed: DataFrame, entity: str) -> DataFrame:
    """Return an entity's records that have a valid date, in the schema of the entity's table."""
    return (
        extract_entity_records(feed, entity)
        .filter(isnotnull("data_date"))
        .drop(*DELIVERY_ORDER)
    )


def is_valid_record(entity: str) -> Column:
    """Return whether a record's data_date and required id are both non-null."""
    return isnotnull("data_date") & isnotnull(RECORD_KEYS[entity])


def corrected_table(feed: DataFrame, entity: str) -> DataFrame:
    """Like ``entity_table``, but drop invalid records and keep the latest per deduplication key, if there is one."""
    records = extract_entity_records(feed, entity).filter(is_valid_record(entity))
    if entity in RECORD_SUBJECTS:
        records = latest_per_key(
            records, ["data_date", *RECORD_SUBJECTS[entity]], DELIVERY_ORDER
        )
    return records.select(*TABLE_SCHEMAS[entity])


def _count_missing_keys(entity: str) -> Column:
    return array_size(F.filter(col(f"{entity}_records")[RECORD_KEYS[entity]], isnull))


def parse_deliveries(
    feed: DataFrame, entities: Sequence[str] = FEED_ENTITIES
) -> DataFrame:
    """Apply ``with_parsed_records`` for storage, keeping raw JSON only where it is malformed or has missing keys."""
    invalid_json = {
        f"{name}_json": when(
            ~_count_missing_keys(name).eqNullSafe(0), col(f"{name}_json")
        )
        for name in entities
    }
    return with_parsed_records(feed, entities).withColumns(invalid_json)


def find_delivery_errors(
    feed: DataFrame, entities: Sequence[str] = FEED_ENTITIES
) -> DataFrame:
    """Return one row (delivery_id, column_name, reason, n_bad, raw_value) per invalid column of a delivery.

    The reason is bad_date, unreadable for a value that is not a JSON array of objects, or missing_key for
    an array with n_bad records that lack an integer key.
    """

    def build_error(column: str, reason: str, n_bad: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(reason).alias("reason"),
            n_bad.cast("bigint").alias("n_bad"),
            col(column).alias("raw_value"),
        )

    def find_entity_error(entity: str) -> Column:
        json_column = f"{entity}_json"
        n_bad = _count_missing_keys(entity)
        parse_error = when(
            isnotnull(json_column) & n_bad.isNull(),
            build_error(json_column, "unreadable", lit(1)),
        )
        return parse_error.when(
            n_bad > 0, build_error(json_column, "missing_key", n_bad)
        )

    date_error = when(isnull("data_date"), build_error("feed_date", "bad_date", lit(1)))
    errors = array_compact(array(date_error, *map(find_entity_error, entities)))
    return with_parsed_records(with_data_date(feed), entities).select(
        "delivery_id", inline(errors)
    )


def list_feed_entities(feed: DataFrame) -> list[str]:
    """List the entities that have a JSON column in the feed, whether or not they have a declared schema."""
    return [
        name.removesuffix("_json") for name in feed.columns if name.endswith("_json")
    ]


def extract_untyped_records(feed: DataFrame, value_type: str) -> DataFrame:
    """Return one row (entity, data_date, record) per record with a valid date, parsed as a map keyed by field name."""
    json_columns = [
        col(f"{entity}_json").alias(entity) for entity in list_feed_entities(feed)
    ]
    records = explode(parse_objects("cell", f"map<string, {value_type}>")).alias(
        "record"
    )
    deliveries = filter_dated_deliveries(allow_duplicate_json_keys(feed))
    return deliveries.unpivot("data_date", json_columns, "entity", "cell").select(
        "entity", "data_date", records
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per entity and field: present, null and absent counts, and first and last dates seen."""
    date_range_aggs = (
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    # There are few distinct field sets, so pre-aggregate by field set before exploding into fields.
    field_sets = materialize(
        extract_untyped_records(
            read_json_table(spark, data_dir, "daily_feed"), "string"
        )
        .withColumns({"first_date": col("data_date"), "last_date": col("data_date")})
        .groupBy(
            "entity",
            map_keys("record").alias("fields"),
            map_keys(map_filter("record", lambda _, value: value.isNull())).alias(
                "null_fields"
            ),
        )
        .agg(count("*").alias("n_records"), *date_range_aggs)
    )
    n_null = when(
        array_contains("null_fields", col("field")), col("n_records")
    ).otherwise(0)
    field_stats = (
        field_sets.withColumn("field", explode(array_distinct("fields")))
        .groupBy("entity", "field")
        .agg(
            F.sum("n_records").alias("n_present"),
            F.sum(n_null).alias("n_null"),
            *date_range_aggs,
        )
    )
    totals = field_sets.groupBy("entity").agg(F.sum("n_records").alias("n_records"))
    n_absent = (col("n_records") - col("n_present")).alias("n_absent")
    joined = field_stats.join(totals, "entity")
    return joined.select(
        "entity", "field", "n_present", "n_null", n_absent, "first_date", "last_date"
    )
