"""Shared fixtures: a single Spark session for all tests, and common data directories."""

from __future__ import annotations

import pytest

from grandstand.operators import joins
from grandstand.session import build_session
from tests.messy_league import generate_messy_tables
from tests.support import sample_dir, write_tables

# The tests generate thousands of classes, and Hadoop starts a process for every local file it writes.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
# The scaling tests read task metrics from the event log; these large events are excluded from it.
PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
        # A small set of duplicate rows would compress to almost nothing and not trigger skew handling.
        "spark.shuffle.compress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("local[4]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings until the end of the test."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs by disabling size-based broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.fixture
def out(tmp_path):
    """Return a temporary path for a job's output."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
