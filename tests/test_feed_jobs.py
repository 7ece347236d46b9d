"""Tests for feed loading, upserts and snapshots. All deliveries, including malformed ones, are synthetic."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import pytest

from grandstand.jobs import inference, loading, profile, snapshots, upserts
from grandstand.sources.schemas import DIMENSION_TABLES, FEED_ENTITIES, TABLE_SCHEMAS
from grandstand.sources.tables import read_table
from tests.messy_league import generate_messy_tables
from tests.rows import delivery_row, engagement_row, game_row
from tests.support import (
    Stopped,
    assert_matches_statement,
    assert_rows_equal,
    parse_date,
    get_file_mtimes,
    parse_datetime,
    inject_crash,
    write_tables,
)


def engagement_records(*pairs: tuple) -> list[dict]:
    """Build engagement records from (player ID, target1) pairs."""
    return [{"playerId": player_id, "target1": value} for player_id, value in pairs]


def test_unnest_publishes_typed_tables_and_overwrites_on_rerun(spark, tmp_path, out):
    large_events = [
        {"gamePk": 1, "inning": 1, "description": 'a "long", long\nplay ' * 10_000}
    ]
    feed = [
        delivery_row(
            1,
            "20220501",
            engagement=engagement_records((7, 1.5), ("N/A", 2)),
            events=large_events,
        ),
        delivery_row(2, "20220532", engagement=engagement_records((7, 9))),
        delivery_row(3, "20220502", engagement='[{"playerId": 7, "tar'),
    ]
    data_dir = write_tables(tmp_path / "in", daily_feed=feed)
    for _ in range(2):
        loading.daily_feed_unnest(spark, data_dir, out)
    for entity in FEED_ENTITIES:
        assert spark.table(f"daily_{entity}").dtypes == list(
            TABLE_SCHEMAS[entity].items()
        )
    assert_rows_equal(
        spark.table("daily_engagement").select("player_id", "target1"),
        [(7, 1.5), (None, 2.0)],
    )
    assert_rows_equal(
        spark.table("daily_events"),
        [(parse_date("2022-05-01"), *large_events[0].values())],
    )
    quarantine_df = spark.read.parquet(f"{out}/daily/quarantine").select(
        "delivery_id", "reason"
    )
    assert_rows_equal(
        quarantine_df, [(1, "missing_key"), (2, "bad_date"), (3, "unreadable")]
    )


def test_csv_load_handles_feed_without_delivery_metadata_and_renamed_headers(
    spark, tmp_path, out
):
    files = {
        "seasons": "lastDate1stHalf,seasonId\n2022-07-17,2022\n",
        "teams": "id,venue,teamName\n3,Old Park,Owls\n",
        "players": "playerId,DOB,height\n7,1990-04-08,74\n",
        "awards": "awardId,playerId\nMVP,7\n",
        "daily_feed": 'date,fans,playerBoxScores\n20220501,"[{""playerId"": 7, ""target1"": 2}]",\n',
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    with pytest.raises(ValueError, match="no column season_year"):
        loading.csv_load(spark, str(tmp_path), out)
    column_mapping = {
        "seasonId": "season_year",
        "id": "team_id",
        "date": "feed_date",
        "fans": "engagement",
    }
    summary_df = loading.csv_load(
        spark, str(tmp_path), out, column_mapping, [*DIMENSION_TABLES, "awards"]
    )
    assert_rows_equal(
        summary_df, [("engagement", parse_date("2022-05-01"), 1, 1, 0, 0)]
    )
    assert_rows_equal(spark.table("dim_teams"), [(3, "Owls", None, None, "Old Park")])
    assert_rows_equal(spark.table("dim_awards"), [("MVP", 7)])
    assert_rows_equal(
        spark.table("dim_seasons").select("season_year", "last_date_1st_half"),
        [(2022, parse_date("2022-07-17"))],
    )
    assert_rows_equal(
        spark.table("dim_players").select("player_id", "dob", "height"),
        [(7, parse_date("1990-04-08"), 74)],
    )


def test_quarantine_preserves_raw_values(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in", daily_feed=[delivery_row(1, "May 1", games="[{", rosters=[])]
    )
    loading.feed_quarantine(spark, data_dir, out)
    expected = [
        (1, "feed_date", "bad_date", 1, "May 1"),
        (1, "games_json", "unreadable", 1, "[{"),
    ]
    assert_rows_equal(spark.read.parquet(f"{out}/quarantine"), expected)


def test_every_payload_is_loaded_or_quarantined(spark, tmp_path, out, settings):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    payloads = [
        [{"gamePk": 0, "description": "x" * 21_000_000}],
        '[{"gamePk": 9, "gamePk": 1, "description": {"a": 1, "a": 2}, "inning": 4}]',
        '[{"gamePk": 2}],[]] junk',
    ]
    feed = [
        delivery_row(delivery_id, "20220501", events=payload)
        for delivery_id, payload in enumerate(payloads)
    ]
    loading.daily_feed_unnest(
        spark, write_tables(tmp_path / "in", daily_feed=feed), out
    )
    events_df = spark.table("daily_events").selectExpr(
        "game_pk", "inning", "length(description)"
    )
    assert_rows_equal(events_df, [(0, None, 21_000_000), (1, 4, None)])
    assert_rows_equal(
        spark.read.parquet(f"{out}/daily/quarantine"),
        [(2, "events_json", "unreadable", 1, payloads[2])],
    )


def test_dimension_import_preserves_numeric_precision_and_text(spark, tmp_path, out):
    large_number, overflow_number = "9" * 30, "9" * 40
    content = f'id,a.b,wide,too wide,note,none\n1,0.10,{large_number},{overflow_number},1,\n1,-2,1,1,N/A,""\n'
    (tmp_path / "prize-money.csv").write_text(content)
    (tmp_path / "blank.csv").write_text("id\n")
    profile_df = loading.dimension_files_import(
        spark, str(tmp_path), out, ["prize-money", "blank"]
    )
    expected = [
        ("id", 1, 2, 2, 1, True, "bigint"),
        ("a.b", 2, 2, 2, 2, True, "decimal(3,2)"),
        ("wide", 3, 2, 2, 2, True, "decimal(30,0)"),
        ("too wide", 4, 2, 2, 2, True, "string"),
        ("note", 5, 2, 2, 2, False, "string"),
        ("none", 6, 2, 0, 0, False, "string"),
    ]
    assert_rows_equal(
        profile_df,
        [("prize-money", *row) for row in expected]
        + [("blank", "id", 1, 0, 0, 0, False, "string")],
    )
    first_row_df = spark.table("dim_prize_money").filter("note = '1'")
    assert_rows_equal(
        first_row_df,
        [(1, Decimal("0.10"), Decimal(large_number), overflow_number, "1", None)],
    )


def test_dimensions_are_registered_as_typed_tables(spark, sample, out):
    loading.dimension_csv_load(spark, sample, out)
    for name in DIMENSION_TABLES:
        assert_rows_equal(
            spark.table(f"dim_{name}"),
            read_table(spark, sample, name).replace("", None),
        )


def test_schema_is_inferred_for_undeclared_dimension(spark, tmp_path, out):
    (tmp_path / "awards.csv").write_text(
        'award_date,player_id,name\n2017-11-07,7,"Glove, gold"\n'
    )
    loading.load_dimensions(spark, str(tmp_path), out, ["awards"])
    assert_rows_equal(
        spark.table("dim_awards"), [(parse_date("2017-11-07"), 7, "Glove, gold")]
    )


def test_schema_inference_preserves_all_fields_with_lossless_types(
    spark, tmp_path, out
):
    may_1_events = [
        {
            "gamePk": 1,
            "speed": 90,
            "day": "2022-05-01",
            "at": "2022-05-01T19:05:00Z",
            "mixed": 1,
            "never": None,
        }
    ]
    may_2_events = [
        {
            "gamePk": 2,
            "GamePk": True,
            "speed": 88.5,
            "mixed": "N/A",
            "pitch.zone": {"x": 1},
            "dataDate": "soon",
        }
    ]
    feed = [
        delivery_row(1, "20220501", events=may_1_events),
        delivery_row(2, "20220502", events=may_2_events),
        delivery_row(3, "x", events=may_2_events),
    ]
    columns_df = inference.feed_unnest_inferred(
        spark, write_tables(tmp_path / "in", daily_feed=feed), out
    )
    inferred_columns = (
        columns_df.filter("entity = 'events'")
        .select("field", "column_name", "data_type")
        .collect()
    )
    expected = {
        "feed_date": ("date", [parse_date("2022-05-01"), parse_date("2022-05-02")]),
        "gamePk": ("bigint", [1, 2]),
        "GamePk": ("boolean", [None, True]),
        "speed": ("double", [90.0, 88.5]),
        "day": ("date", [parse_date("2022-05-01"), None]),
        "at": ("timestamp_ntz", [parse_datetime("2022-05-01T19:05"), None]),
        "mixed": ("string", ["1", "N/A"]),
        "never": ("string", [None, None]),
        "pitch.zone": ("string", [None, '{"x":1}']),
        "dataDate": ("string", [None, "soon"]),
    }
    rows = (
        spark.read.parquet(f"{out}/inferred/events.parquet")
        .orderBy("data_date")
        .collect()
    )
    assert {
        field: (data_type, [row[name] for row in rows])
        for field, name, data_type in inferred_columns
    } == expected


def test_schema_inference_preserves_excess_fields_and_large_integers(
    spark, tmp_path, out
):
    events = [{"gamePk": 1, f"note {i}": i} for i in range(10_001)]
    awards = [{"amount": 9007199254740993}, {"amount": 0.5}]
    data_dir = write_tables(
        tmp_path / "in",
        daily_feed=[delivery_row(1, "20220501", events=events, awards=awards)],
    )
    inference.feed_unnest_inferred(spark, data_dir, out, max_columns=2)
    events_df = spark.read.parquet(f"{out}/inferred/events.parquet")
    assert events_df.columns == ["data_date", "game_pk", "note_0", "other_fields"]
    assert_rows_equal(
        events_df.selectExpr("explode(other_fields)"),
        [(f"note {i}", str(i)) for i in range(1, 10_001)],
    )
    amounts_df = spark.read.parquet(f"{out}/inferred/awards.parquet").select("amount")
    assert_rows_equal(amounts_df, [("9007199254740993",), ("0.5",)])


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_inferred_and_declared_schemas_load_the_same_record_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    inferred_df = inference.feed_unnest_inferred(spark, data_dir).filter(
        "position = 1 AND n_rows > 0"
    )
    declared_df = (
        loading.daily_feed_unnest(spark, data_dir).groupBy("entity").sum("n_records")
    )
    assert_rows_equal(inferred_df.select("entity", "n_rows"), declared_df)


def test_profile_writes_column_types_and_previews(spark, sample, out):
    profile.table_profile(spark, sample, out)
    columns_df = spark.read.parquet(f"{out}/profile/columns").filter(
        "table_name = 'teams'"
    )
    assert_rows_equal(
        columns_df.select("column_name", "data_type"), TABLE_SCHEMAS["teams"].items()
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/profile/previews")
        .groupBy("table_name")
        .count()
        .select("count"),
        [(5,)] * 9,
    )


def test_upsert_keeps_correction_after_out_of_order_and_replayed_deliveries(
    spark, tmp_path, out
):
    history = [
        engagement_row("2022-04-01", player_id, 1.0, math.nan)
        for player_id in (1, 2, 2, 3)
    ]
    original = delivery_row(
        2,
        "20220401",
        received="2022-05-01",
        engagement=engagement_records((1, 5), (4, 5)),
    )
    correction = delivery_row(
        1,
        "20220401",
        received="2022-05-02",
        engagement=engagement_records((1, 6), (1, 7), (2, 1), (None, 3)),
    )
    for run_index, feed in enumerate(
        [[correction], [original], [original, correction]]
    ):
        data_dir = write_tables(
            tmp_path / str(run_index), engagement=history, daily_feed=feed
        )
        merged_df = upserts.engagement_feed_upsert(spark, data_dir, out).select(
            "player_id", "target1", "action"
        )
        expected = [
            (1, 7.0, "updated"),
            (2, 1.0, "unchanged"),
            (3, 1.0, "unchanged"),
            (4, 5.0, "inserted"),
        ]
        assert_rows_equal(merged_df, expected if run_index else expected[:3])
    assert_rows_equal(
        spark.read.parquet(f"{out}/set_aside/engagement").select(
            "delivery_id", "target1"
        ),
        [(1, 3.0)],
    )


def test_late_delivery_for_earlier_date_does_not_overwrite_rescheduled_game(
    spark, tmp_path, out
):
    postponed_games = [game_row("2022-04-01", 5, 1, 2, None, None)]
    rescheduled_delivery = delivery_row(
        1, "20220601", received="2022-06-02", games=[{"gamePk": 5, "homeScore": 3}]
    )
    late_delivery = delivery_row(
        2, "20220501", received="2022-09-01", games=[{"gamePk": 5}]
    )
    for run_index, (feed, n_days) in enumerate(
        [
            ([rescheduled_delivery], 2),
            ([late_delivery], 3),
            ([late_delivery, rescheduled_delivery], 3),
        ]
    ):
        data_dir = write_tables(
            tmp_path / str(run_index), games=postponed_games, daily_feed=feed
        )
        merged_df = upserts.games_feed_upsert(spark, data_dir, out).select(
            "data_date", "home_score", "source", "n_days"
        )
        assert_rows_equal(merged_df, [(parse_date("2022-06-01"), 3, "feed", n_days)])


@pytest.mark.parametrize(
    "upsert", [upserts.engagement_feed_upsert, upserts.games_feed_upsert]
)
def test_upsert_merges_late_arriving_history_and_rerun_is_a_noop(
    spark, tmp_path, messy, out, upsert
):
    partial_tables = {
        name: generate_messy_tables()[name][::2]
        for name in ("engagement", "games", "daily_feed")
    }
    upsert(spark, write_tables(tmp_path / "earlier", **partial_tables), out)
    assert_matches_statement(upsert(spark, messy, out), upsert.__name__, messy)
    mtimes_before = get_file_mtimes(out)
    assert_matches_statement(upsert(spark, messy, out), upsert.__name__, messy)
    assert get_file_mtimes(out) == mtimes_before


def test_snapshot_update_skips_unchanged_partitions_and_recovers_from_crash(
    spark, tmp_path, out, monkeypatch
):
    initial_deliveries = [
        delivery_row(day, f"2022050{day}", engagement=engagement_records((7, 1)))
        for day in (1, 2)
    ]
    initial_deliveries.append(
        delivery_row(3, "20220503", rosters=[{"playerId": 7, "teamId": 3}])
    )
    new_deliveries = [
        delivery_row(4, "20220502", rosters=[{"playerId": 7, "teamId": 2}]),
        delivery_row(5, "20220503", engagement=[{}]),
    ]
    full_data_dir = write_tables(
        tmp_path / "whole", daily_feed=initial_deliveries + new_deliveries
    )
    snapshots.wide_snapshot_update(
        spark, write_tables(tmp_path / "first", daily_feed=initial_deliveries), out
    )
    partition_mtimes = get_file_mtimes(f"{out}/feed_snapshot/data_date=2022-05-01")

    # Crash after the date partitions are written but before their deliveries are recorded as loaded.
    inject_crash(monkeypatch, snapshots, "parse_objects")
    with pytest.raises(Stopped):
        snapshots.wide_snapshot_update(spark, full_data_dir, out)
    summary_df = snapshots.wide_snapshot_update(spark, full_data_dir, out).drop(
        "data_date"
    )
    assert_rows_equal(summary_df, [(1, 1, "kept"), (1, 2, "rebuilt"), (0, 2, "added")])
    assert (
        partition_mtimes
        and get_file_mtimes(f"{out}/feed_snapshot/data_date=2022-05-01")
        == partition_mtimes
    )
    snapshots.feed_to_wide_snapshot(spark, full_data_dir, f"{tmp_path}/other")
    full_load_df = snapshots.read_snapshot(spark, f"{tmp_path}/other/feed_snapshot")
    assert_rows_equal(
        snapshots.read_snapshot(spark, f"{out}/feed_snapshot"), full_load_df
    )

    # Duplicate the rows in loaded_deliveries to simulate a job killed mid-append.
    spark.read.parquet(f"{out}/loaded_deliveries").write.parquet(
        f"{out}/loaded_deliveries", mode="append"
    )
    mtimes_before = get_file_mtimes(out)
    summary_df = snapshots.wide_snapshot_update(spark, full_data_dir, out).drop(
        "data_date"
    )
    assert_rows_equal(summary_df, [(1, 1, "kept"), (1, 2, "kept"), (0, 2, "kept")])
    assert get_file_mtimes(out) == mtimes_before


def test_snapshot_deduplicates_repeated_deliveries(spark, tmp_path, out):
    payloads = {
        "engagement": engagement_records((7, 1)),
        "rosters": [{"playerId": 7, "teamId": 2}],
    }
    feed = [
        delivery_row(delivery_id, "20220501", **payloads) for delivery_id in range(1000)
    ]
    snapshot_df = snapshots.feed_to_wide_snapshot(
        spark, write_tables(tmp_path / "in", daily_feed=feed), out
    )
    assert_rows_equal(snapshot_df.select("player_id", "n_copies"), [(7, 1000 * 1000)])
