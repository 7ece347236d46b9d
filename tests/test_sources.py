"""Test storage reads and writes. The edge-case strings and corrupt files are synthetic."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from grandstand.sources import markers, stored_table, workspace
from grandstand.sources.schemas import to_ddl
from grandstand.sources.stored_table import PartitionedTable
from tests.support import (
    Stopped,
    assert_rows_equal,
    parse_date,
    get_file_mtimes,
    inject_crash,
)

EDGE_CASE_TEXTS = [
    *(
        " padded ",
        " ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "ends\\",
        "N/A",
        "null",
        "#note",
        "\t",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\ufeffmark",
        "Z\u00e9ro \U0001f3df\u2028",
        "x" * 300_000,
    ),
    *(
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product('",\\\n\r \0a', repeat=length)
    ),
]


def test_truncated_or_missing_marker_reads_as_empty(spark, tmp_path):
    markers.write_marker(spark, f"{tmp_path}/whole", "done")
    (tmp_path / "cut").write_text("do")
    assert [
        markers.read_marker(spark, f"{tmp_path}/{name}")
        for name in ("whole", "cut", "absent")
    ] == ["done", "", ""]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = Path(workspace.get_checkpoint_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    materialized_df = workspace.materialize(spark.range(5))
    assert checkpoint_dir.is_relative_to(shared_dir)
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert materialized_df.count() == 5


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)


APRIL = parse_date("2021-04-09")
MAY = parse_date("2021-05-09")
JUNE = parse_date("2021-06-09")
COLUMNS = {"key": "int", "seen": "date", "note": "string"}
UPDATED_ROWS = [
    (1, APRIL, "first"),
    (2, JUNE, "moved"),
    (3, JUNE, "first"),
    (4, JUNE, None),
]


@pytest.fixture
def table(spark, out):
    partitioned_table = PartitionedTable(spark, out, COLUMNS, ["key"], dated_by="seen")
    assert partitioned_table.read().isEmpty()
    partitioned_table.upsert(
        spark.createDataFrame(
            [(1, APRIL, "first"), (2, MAY, "first"), (3, JUNE, "first")],
            to_ddl(COLUMNS),
        )
    )
    return partitioned_table


@pytest.fixture
def update(spark):
    return spark.createDataFrame([(2, JUNE, "moved"), (4, JUNE, None)], to_ddl(COLUMNS))


def test_upsert_moves_key_without_rewriting_unaffected_partitions(table, update, out):
    april_mtimes = get_file_mtimes(f"{out}/rows/period=2021-04-01")
    table.upsert(update)
    assert_rows_equal(table.read(), UPDATED_ROWS)
    assert (
        april_mtimes
        and get_file_mtimes(f"{out}/rows/period=2021-04-01") == april_mtimes
    )


def test_next_read_completes_partially_applied_upsert(table, update, monkeypatch):
    # Crash after the June partition is overwritten, while the May partition still contains the moved key.
    inject_crash(monkeypatch, stored_table, "store", calls=[2])
    with pytest.raises(Stopped):
        table.upsert(update)
    assert_rows_equal(table.read(), UPDATED_ROWS)


def test_upsert_crash_before_commit_leaves_table_unchanged(table, update, monkeypatch):
    rows_before = table.read().collect()
    inject_crash(monkeypatch, stored_table, "write_marker")
    with pytest.raises(Stopped):
        table.upsert(update)
    assert_rows_equal(table.read(), rows_before)
    table.upsert(update)
    assert_rows_equal(table.read(), UPDATED_ROWS)
