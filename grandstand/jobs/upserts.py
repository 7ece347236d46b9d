"""Upsert the feed's new and corrected records into stored tables.

Each stored row tracks its source delivery, so applying deliveries is idempotent and order-independent.
Each run merges the unapplied deliveries and any history rows missing from the table, which supports
late-arriving history. Any delivery for the same day takes precedence over the history.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from grandstand.operators.aggregates import latest_per_key
from grandstand.operators.joins import broadcast_if_small, enrich
from grandstand.plans.feed import (
    DELIVERY_ORDER,
    extract_entity_records,
    is_valid_record,
)
from grandstand.plans.scores import PLAYER_DAY_KEYS, deduplicate_player_days
from grandstand.sources.schemas import TABLE_SCHEMAS, TARGETS
from grandstand.sources.stored_table import PartitionedTable
from grandstand.sources.tables import (
    read_parquet_or_empty,
    read_table,
    repartition_for_parsing,
    store,
)
from grandstand.sources.workspace import new_temp_path, materialize

_GAME_VERSION_COLUMNS = ("data_date", *DELIVERY_ORDER)


@contextmanager
def _consume_new_records(
    spark: SparkSession, data_dir: str, output_dir: str, entity: str
) -> Iterator[DataFrame]:
    """Yield the entity's valid records from unapplied deliveries, quarantining those without a date or key.

    Deliveries are checkpointed only after the block succeeds, so an interrupted run is safe to retry.
    """
    checkpoint_path = f"{output_dir}/applied_deliveries/{entity}"
    applied_ids = read_parquet_or_empty(spark, checkpoint_path, "delivery_id bigint")
    feed = read_table(spark, data_dir, "daily_feed")
    new_ids = materialize(
        feed.select("delivery_id").join(applied_ids, "delivery_id", "left_anti")
    )
    n_new, min_id, max_id = new_ids.agg(
        count("*"), F.min("delivery_id"), F.max("delivery_id")
    ).first()
    # The range filter lets the scan skip the files of earlier deliveries.
    candidates = repartition_for_parsing(feed).filter(
        col("delivery_id").between(min_id, max_id)
    )
    deliveries = candidates.join(
        broadcast_if_small(new_ids, n_new), "delivery_id", "left_semi"
    )
    records = materialize(extract_entity_records(deliveries, entity))
    if n_new:
        store(
            records.filter(~is_valid_record(entity)),
            f"{output_dir}/set_aside/{entity}/n_earlier={applied_ids.count()}",
        )
    yield records.filter(is_valid_record(entity))
    if n_new:
        new_ids.write.parquet(checkpoint_path, mode="append")


def get_engagement_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of current engagement targets per player and day."""
    columns = TABLE_SCHEMAS["engagement"] | DELIVERY_ORDER
    return PartitionedTable(
        spark,
        f"{output_dir}/current_engagement",
        columns,
        PLAYER_DAY_KEYS,
        dated_by="data_date",
    )


def get_games_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table holding each game's current version and the days on which it was reported."""
    columns = TABLE_SCHEMAS["games"] | DELIVERY_ORDER | {"days": "array<date>"}
    return PartitionedTable(
        spark, f"{output_dir}/current_games", columns, ["game_pk"], dated_by="data_date"
    )


def _anti_join_without_pushdown(
    deduplicated_df: DataFrame, other_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Perform a left anti join that Spark cannot push down below the deduplication."""
    joined = enrich(
        deduplicated_df,
        other_df.select(*join_keys, lit(True).alias("is_found")),
        join_keys,
    )
    return joined.filter(isnull("is_found")).drop("is_found")


def _get_latest_targets(records: DataFrame) -> DataFrame:
    return latest_per_key(records, PLAYER_DAY_KEYS, DELIVERY_ORDER)


def _merge_game_versions(stored_and_new: DataFrame) -> DataFrame:
    """Keep the latest of each game's stored and new rows, with the union of their ``days`` arrays."""
    merged_days = sort_array(array_distinct(flatten(collect_list("days"))))
    return latest_per_key(
        stored_and_new, ["game_pk"], _GAME_VERSION_COLUMNS, days=merged_days
    )


def _with_upsert_action(merged: DataFrame, history: DataFrame) -> DataFrame:
    """Add each row's upsert action. Only feed rows are compared, against the history in their date range."""
    feed_rows = merged.filter(isnotnull("delivery_id"))
    first_day, last_day = feed_rows.agg(F.min("data_date"), F.max("data_date")).first()
    history_in_range = history.filter(col("data_date").between(first_day, last_day))
    joined = enrich(
        feed_rows,
        history_in_range.select(*PLAYER_DAY_KEYS, struct(*TARGETS).alias("before")),
        PLAYER_DAY_KEYS,
    )
    action = when(isnull("before"), "inserted").when(
        col("before") == struct(*TARGETS), "unchanged"
    )
    history_only_rows = merged.filter(isnull("delivery_id")).withColumn(
        "action", lit("unchanged")
    )
    return history_only_rows.unionByName(
        joined.withColumn("action", action.otherwise("updated")).drop("before")
    )


def engagement_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's engagement records into the stored history.

    Returns the merged rows, each marked inserted, updated or unchanged relative to the history.
    """
    output_dir = output_dir or new_temp_path(spark, "engagement-upsert")
    table = get_engagement_table(spark, output_dir)
    history = deduplicate_player_days(read_table(spark, data_dir, "engagement")).select(
        *PLAYER_DAY_KEYS, *TARGETS
    )
    missing_history = _anti_join_without_pushdown(
        history, table.read(), PLAYER_DAY_KEYS
    )
    with _consume_new_records(spark, data_dir, output_dir, "engagement") as records:
        updates = _get_latest_targets(records)
        table.merge(
            updates.unionByName(
                _anti_join_without_pushdown(missing_history, updates, PLAYER_DAY_KEYS),
                allowMissingColumns=True,
            ),
            _get_latest_targets,
        )
    return _with_upsert_action(table.read(), history).select(
        *PLAYER_DAY_KEYS, *TARGETS, "action"
    )


def games_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's games, keeping one current row per game as games are rescheduled and scores corrected.

    The version with the latest data_date is current, so a late delivery for an earlier day never overwrites it.
    """
    output_dir = output_dir or new_temp_path(spark, "games-upsert")
    table = get_games_table(spark, output_dir)
    stored_game_days = table.read().select(
        "game_pk", explode("days").alias("data_date")
    )
    missing_history = _anti_join_without_pushdown(
        read_table(spark, data_dir, "games").distinct(),
        stored_game_days,
        ["game_pk", "data_date"],
    )
    reported_days = sort_array(collect_set("data_date"))
    with _consume_new_records(spark, data_dir, output_dir, "games") as records:
        versions = records.unionByName(missing_history, allowMissingColumns=True)
        table.merge(
            latest_per_key(
                versions, ["game_pk"], _GAME_VERSION_COLUMNS, days=reported_days
            ),
            _merge_game_versions,
        )

    return table.read().select(
        *(
            "game_pk",
            "data_date",
            "game_type",
            "home_id",
            "away_id",
            "home_score",
            "away_score",
        ),
        when(isnull("delivery_id"), "history").otherwise("feed").alias("source"),
        size("days").cast("bigint").alias("n_days"),
    )
