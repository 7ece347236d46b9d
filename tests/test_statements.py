"""Test that commands with deterministic output match their reference SQL statements."""

from __future__ import annotations

import pytest

from grandstand.catalog import COMMANDS
from tests.support import assert_matches_statement


@pytest.mark.parametrize("name", ["wide_join_coverage"])
def test_salted_joins_match_reference_sql(spark, messy, as_if_large, name):
    assert_matches_statement(COMMANDS[name](spark, messy), name, messy)
