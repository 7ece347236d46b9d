"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from grandstand.plans import estimates
from grandstand.sources.schemas import TABLE_SCHEMAS
from grandstand.statements import build_statement
from tests.support import query_pandas, query_rows


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_player_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT ['team_year', 'team', 'year', 'all'][grouping(team_id, year) + 1], team_id, year,
            count(*), count(DISTINCT player_id)
        FROM (SELECT *, year(data_date) AS year FROM rosters WHERE team_id IS NOT NULL)
        GROUP BY CUBE (team_id, year) HAVING count(*) > 0
    """
    actual = {
        row[:4]: row[4]
        for row in estimates.approx_team_players(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in query_rows(data_dir, exact_counts_sql)}, rel=0.05
    )


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    expected = {}
    for table in estimates.LARGE_TABLES:
        table_pdf = query_pandas(data_dir, f"SELECT * FROM {table}")
        expected |= {
            (table, name, table_pdf[name].count()): table_pdf[name].nunique()
            for name in TABLE_SCHEMAS[table]
        }
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_column_cardinality(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_quantiles_are_observed_scores_within_rank_error_bound(spark, data_dir):
    scores_sql = f"""
        SELECT primary_position_name, year(data_date), list(target_avg ORDER BY target_avg)
        FROM ({build_statement("scored_rows")}) JOIN players USING (player_id)
        WHERE target_avg IS NOT NULL AND primary_position_name IS NOT NULL GROUP BY ALL
    """
    scores_by_group = {
        (position, year): scores
        for position, year, scores in query_rows(data_dir, scores_sql)
    }
    actual = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert sorted((row[:2], row.percent) for row in actual) == sorted(
        product(scores_by_group, (25, 50, 75, 95, 99))
    )
    for position, year, percent, n_rows, value in actual:
        scores = scores_by_group[position, year]
        ranks = np.flatnonzero(np.abs(np.array(scores) - value) < 1e-9) + 1
        assert n_rows == len(scores)
        assert np.abs(ranks - n_rows * percent / 100).min() <= 0.002 * n_rows + 1
