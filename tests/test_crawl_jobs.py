"""Tests for crawl job output, reruns and crash recovery. All documents are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from grandstand.jobs import crawl_run, flattening
from tests.rows import response_row, schedule_document
from tests.support import (
    Stopped,
    assert_rows_equal,
    parse_date,
    get_file_mtimes,
    collect_sorted,
    inject_crash,
    write_tables,
)

MAY_1 = "2021-05-01"
MAY_2 = "2021-05-02"
MAY_3 = "2021-05-03"
WPA_CHART = [{"gamePk": "12", "wpaValues": [{"atBatIndex": 0}, {"atBatIndex": 1}]}]
SCHEDULE_RESPONSES = [
    response_row(1, MAY_1, schedule_document(99), fetched="2021-05-01", league_id=1),
    response_row(
        2,
        MAY_1,
        schedule_document(12, 11, 0, wpa=WPA_CHART),
        fetched="2021-05-02",
        league_id=1,
    ),
    response_row(3, MAY_1, "<html>busy</html>", fetched="2021-05-03", league_id=1),
    response_row(
        4,
        MAY_2,
        schedule_document(13, wpa=WPA_CHART),
        fetched="2021-05-03",
        league_id=1,
    ),
    response_row(5, MAY_3, {}, league_id=1),
    response_row(6, MAY_3, schedule_document(14), status=500, league_id=1),
    response_row(
        7, "2001-12-31", schedule_document(10), fetched="2021-05-03", league_id=1
    ),
]
GAME_RESPONSES = [
    response_row(1, MAY_1, {"game_status": "live"}, fetched="2021-05-01", game_pk=11),
    response_row(
        2,
        MAY_1,
        {"game_status": "F", "away_lineup": [4, 4], "home_lineup": "none"},
        fetched=MAY_2,
        game_pk=11,
    ),
    response_row(3, MAY_1, None, status=None, game_pk=11),
    response_row(4, MAY_1, {"error": "Invalid Game PK."}, game_pk=12),
    response_row(5, MAY_2, '{"game_status": "F', game_pk=13),
    response_row(6, MAY_2, {}, game_pk=77),
]


@pytest.fixture
def logs(tmp_path):
    return write_tables(
        tmp_path / "in",
        schedule_responses=SCHEDULE_RESPONSES,
        game_responses=GAME_RESPONSES,
    )


def read_landed_documents(landing_dir: str) -> dict[str, dict]:
    """Return the documents in a landing directory, indexed by object key."""
    records = [
        json.loads(line)
        for file in Path(landing_dir).rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    documents = {record["object_key"]: json.loads(record["body"]) for record in records}
    assert len(documents) == len(records)
    return documents


def test_games_join_at_bats_only_within_the_same_document(spark, logs, out):
    flat_df = flattening.schedule_flatten_csv(spark, logs, out).select(
        "request_date", "game_pk", "at_bat_index", "season"
    )
    may_1_rows = [
        (parse_date(MAY_1), *row, "N/A")
        for row in [(12, 0), (12, 1), (11, None), (0, None)]
    ]
    may_2_rows = [
        (parse_date(MAY_2), *row, "N/A") for row in [(12, 0), (12, 1), (13, None)]
    ]
    assert_rows_equal(flat_df, may_1_rows + may_2_rows)


def test_narrower_date_range_filters_rows_without_rewriting_partitions(
    spark, logs, out
):
    assert (
        flattening.schedule_flatten_csv(spark, logs, out, start_year=2001).count() == 8
    )
    assert flattening.game_flatten_csv(spark, logs, out).count() == 2
    mtimes_before = get_file_mtimes(out)
    assert flattening.schedule_flatten_csv(spark, logs, out).count() == 7
    games_df = flattening.game_flatten_csv(spark, logs, out, last_day=parse_date(MAY_1))
    assert_rows_equal(
        games_df,
        [(parse_date(MAY_1), 11, "N/A", "N/A", "N/A", "F", "N/A", [4, 4], [], [], [])],
    )
    assert get_file_mtimes(out) == mtimes_before


def test_new_response_rewrites_only_its_date_partition(spark, tmp_path, logs, out):
    flattening.game_flatten_csv(spark, logs, out)
    mtimes_before = get_file_mtimes(out)
    incremental_dir = write_tables(
        tmp_path / "new", game_responses=[response_row(7, MAY_2, {}, game_pk=13)]
    )
    assert_rows_equal(
        flattening.game_flatten_csv(spark, incremental_dir, out).select("game_pk"),
        [(11,), (13,), (77,)],
    )
    changed_partitions = {
        str(Path(name).parent)
        for name, _ in mtimes_before.items() ^ get_file_mtimes(out).items()
        if "day=" in name
    }
    assert changed_partitions == {
        f"{dataset}/year=2021/month=05/day=02"
        for dataset in ("games", "processed_games")
    }


def test_all_game_document_fields_are_preserved_in_a_new_session(spark, tmp_path, out):
    body = (
        '{"a": 1, "a": {"b": [1, "x"]}, "A": "", "": null, "gamePk": 5, "scoreboard": {"gamePk": 6}, "away_lineup": 7,'
        ' "home_lineup": [1, null], "home_team_data": [{"p": 1, "p": "%s"}]}'
        % ("x" * 21_000_000)
    )
    data_dir = write_tables(
        tmp_path / "in", game_responses=[response_row(1, MAY_1, body, game_pk=11)]
    )
    expected = {
        "a": '{"b":[1,"x"]}',
        "A": "",
        "": "N/A",
        "gamePk": "6",
        "team_id": "N/A",
        "team_name": "N/A",
    }
    expected |= dict.fromkeys(
        ("away_lineup", "away_pitcher_lineup", "home_pitcher_lineup"), "[]"
    )
    fields_df = flattening.game_document_fields(
        spark.newSession(), data_dir, out
    ).select("field", "value")
    assert_rows_equal(fields_df, [*expected.items(), ("home_lineup", "[1,null]")])


def test_non_json_files_are_ignored_and_malformed_files_are_reported(spark, logs, out):
    expected = collect_sorted(flattening.schedule_flatten_csv(spark, logs, out))
    partition_dir = Path(out, "schedules/year=2021/month=05/day=01")
    (partition_dir / "index.csv").write_text("a,b\n1,2\n")
    (partition_dir / "broken.json").write_text('{"league_id": 2, "body": "{\\"sche\n')
    flattening.write_flat_schedules(spark, out, out)
    assert_rows_equal(flattening.read_flat_schedules(spark, out), expected)
    report = spark.read.parquet(f"{out}/reports/processed_schedules").collect()
    assert [(Path(row.file).name, row.n_unreadable) for row in report] == [
        ("broken.json", 1)
    ]


@pytest.fixture
def later_logs(tmp_path):
    """Write updated response logs in which May 2 no longer has games and May 3 has a new document."""
    new_responses = [
        response_row(8, MAY_2, schedule_document(), league_id=1),
        response_row(9, MAY_3, schedule_document(14), league_id=2),
    ]
    failed_response = response_row(10, MAY_1, None, status=503, league_id=1)
    return write_tables(
        tmp_path / "later",
        schedule_responses=[*SCHEDULE_RESPONSES, *new_responses, failed_response],
        game_responses=GAME_RESPONSES,
    )


def test_update_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path, logs, later_logs, out
):
    flattening.schedule_flatten_update(spark, logs, out)
    unchanged_partition = f"{out}/processed_schedules/year=2021/month=05/day=01"
    partition_mtimes = get_file_mtimes(unchanged_partition)
    actions_df = flattening.schedule_flatten_update(spark, later_logs, out).select(
        "fetch_id", "action", "n_games"
    )
    assert_rows_equal(actions_df, [(2, "kept", 3), (8, "replaced", 0), (9, "added", 1)])
    assert partition_mtimes and get_file_mtimes(unchanged_partition) == partition_mtimes
    full_load_df = flattening.schedule_flatten_csv(
        spark, later_logs, str(tmp_path / "whole")
    )
    assert_rows_equal(flattening.read_flat_schedules(spark, out), full_load_df)

    mtimes_before = get_file_mtimes(out)
    assert_rows_equal(
        flattening.schedule_flatten_update(spark, later_logs, out).select("action"),
        [("kept",)] * 3,
    )
    assert get_file_mtimes(out) == mtimes_before


def test_flattened_rows_are_removed_when_a_day_no_longer_has_games(
    spark, tmp_path, logs, later_logs, out
):
    flattening.schedule_flatten_csv(spark, logs, out)
    full_load_df = flattening.schedule_flatten_csv(
        spark, later_logs, str(tmp_path / "whole")
    )
    assert_rows_equal(
        flattening.schedule_flatten_csv(spark, later_logs, out), full_load_df
    )


def test_update_recovers_from_mid_write_crash(
    spark, tmp_path, logs, later_logs, out, monkeypatch
):
    flattening.schedule_flatten_update(spark, logs, out)
    inject_crash(monkeypatch, flattening, "blank_csv_day")
    with pytest.raises(Stopped):
        flattening.schedule_flatten_update(spark, later_logs, out)
    flattening.schedule_flatten_update(spark, later_logs, out)
    full_load_df = flattening.schedule_flatten_csv(
        spark, later_logs, str(tmp_path / "whole")
    )
    assert_rows_equal(flattening.read_flat_schedules(spark, out), full_load_df)


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path, messy, out):
    flattening.schedule_flatten_resume(spark, messy, out)
    full_load_df = flattening.schedule_flatten_csv(
        spark, messy, str(tmp_path / "whole")
    )
    assert_rows_equal(flattening.read_flat_schedules(spark, out), full_load_df)


EXPECTED_CRAWL_SUMMARY = [
    (parse_date("2001-12-31"), 1, 1, 1, 0, 0),
    (parse_date(MAY_1), 1, 1, 2, 1, 1),
    (parse_date(MAY_2), 1, 1, 1, 0, 0),
    (parse_date(MAY_3), 1, 0, 0, 0, 0),
]


def test_stage_is_retried_after_one_failure(spark, logs, out, monkeypatch):
    inject_crash(monkeypatch, crawl_run, "publish_index")
    assert_rows_equal(
        crawl_run.crawl_to_clean_run(spark, logs, out), EXPECTED_CRAWL_SUMMARY
    )


def test_restart_skips_completed_stages_until_new_responses_arrive(
    spark, logs, later_logs, out, monkeypatch
):
    inject_crash(monkeypatch, crawl_run, "write_flat_games", calls=(1, 2))
    with pytest.raises(Stopped):
        crawl_run.crawl_to_clean_run(spark, logs, out)
    completed_stage_mtimes = get_file_mtimes(out)
    assert_rows_equal(
        crawl_run.crawl_to_clean_run(spark, logs, out), EXPECTED_CRAWL_SUMMARY
    )
    assert completed_stage_mtimes.items() < get_file_mtimes(out).items()

    updated_summary_df = crawl_run.crawl_to_clean_run(spark, later_logs, out)
    assert_rows_equal(
        updated_summary_df,
        [
            *EXPECTED_CRAWL_SUMMARY[:2],
            (parse_date(MAY_2), 1, 1, 0, 0, 0),
            (parse_date(MAY_3), 2, 1, 1, 0, 0),
        ],
    )
