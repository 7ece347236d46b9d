"""Classify the responses in the crawl logs and select the latest document for each request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from grandstand.functions.json_values import (
    allow_duplicate_json_keys,
    get_variant_field,
    parse_object,
)
from grandstand.operators.aggregates import latest_per_key
from grandstand.operators.reshape import with_expensive_column

SCHEDULE_REQUEST_KEYS = ["league_id", "request_date"]
GAME_REQUEST_KEYS = ["request_date", "game_pk"]
FETCH_ORDER = ["fetched_at", "fetch_id"]

HTTP_OK = 200
# The error message that the source returns for a game that does not exist.
UNKNOWN_GAME_ERROR = "Invalid Game PK."


def _with_parsed_document(responses: DataFrame) -> DataFrame:
    document = when(col("status_code") == HTTP_OK, parse_object(col("body")))
    return with_expensive_column(
        allow_duplicate_json_keys(responses), "document", document
    )


def triage_schedules(responses: DataFrame) -> DataFrame:
    """Add each schedule response's parsed document and its outcome: saved, failed, empty or unreadable."""
    outcome = (
        when(~col("status_code").eqNullSafe(HTTP_OK), "failed")
        .when(
            isnull("body") | col("body").rlike(r"\A\s*+(\{\s*\}|null)?\s*\z"), "empty"
        )
        .when(isnull("document"), "unreadable")
        .otherwise("saved")
    )
    return _with_parsed_document(responses).withColumn("outcome", outcome)


def triage_games(responses: DataFrame) -> DataFrame:
    """Add each game response's parsed document and its outcome: saved, failed, or invalid for an unknown game."""
    outcome = (
        when(isnull("document"), "failed")
        .when(
            get_variant_field(col("document"), "error", "string") == UNKNOWN_GAME_ERROR,
            "invalid",
        )
        .otherwise("saved")
    )
    return _with_parsed_document(responses).withColumn("outcome", outcome)


def is_saved() -> Column:
    """Return whether a triaged response contains a valid document."""
    return col("outcome") == "saved"


def get_latest_documents(
    triaged: DataFrame, request_keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the latest saved response for each request, with the given columns.

    The columns are projected first to avoid shuffling the full documents.
    """
    saved = triaged.filter(is_saved()).select(*request_keys, *FETCH_ORDER, *columns)
    return latest_per_key(saved, request_keys, FETCH_ORDER)


def merge_documents_with_action(
    stored: DataFrame, incoming: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the latest stored or incoming document per request, with its upsert action: kept, replaced or added."""
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )
    latest = latest_per_key(
        combined,
        request_keys,
        [*FETCH_ORDER, "is_stored"],
        is_known=bool_or("is_stored"),
    )
    action = (
        when(col("is_stored"), "kept")
        .when(col("is_known"), "replaced")
        .otherwise("added")
    )
    return latest.withColumn("action", action).drop("is_stored", "is_known")
