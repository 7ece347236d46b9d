"""Test the glob automaton against equivalent regular expressions. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from grandstand.llm import queries, url_filter
from grandstand.llm.url_filter import (
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
    site_rules,
)
from tests.llm.corpus_support import ascii_lower, read_stored_rows
from tests.support import assert_rows_equal


def longest_site_rule(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (site + path_prefix, verdict)
        for verdict, site, path_prefix in queries.SITES
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_longest_matching_site_rule_takes_precedence(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus).selectExpr(
        "* except (verdict, glob)", "nvl2(rule, verdict, null)"
    )
    assert_rows_equal(
        verdicts_df,
        [
            (row["page_id"], *longest_site_rule(row["url"]))
            for row in read_stored_rows(corpus, "pages")
        ],
    )


@pytest.mark.parametrize("seed", range(5))
def test_multi_glob_automaton_matches_regex_reference(seed, monkeypatch):
    monkeypatch.setattr(url_filter, "STATE_WORDS_AT_ONCE", 5000)
    rng = random.Random(seed)
    glob_to_regex = {char: char for char in "ab\u00e9/"} | {
        "?": "[^/?]",
        r"\?": r"\?",
        "*a": "[^/?]*a",
        "**b": ".*b",
    }
    rules = [
        rng.choices(list(glob_to_regex), k=rng.randint(2, 9)) for _ in range(150)
    ] + [[], ["a"] * 200]
    texts = [
        "".join(rng.choices("aabb\u00e9/?", k=rng.randint(0, 12))) for _ in range(1500)
    ] + ["a" * 200]
    patterns = [re.compile("".join(map(glob_to_regex.get, rule))) for rule in rules]
    expected = [
        next(
            (n for n, regex in enumerate(patterns) if regex.fullmatch(text)), len(rules)
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(["".join(rule) for rule in rules])
        .first_matches(pa.array(texts))
        .tolist()
        == expected
    )


def test_site_rule_ignores_domain_in_paths_query_strings_and_other_hosts(spark):
    urls = {
        "http://a.b.bad.org/x/1": "block",
        "http://notbad.org/x/": "allow",
        "http://good.org/.bad.org/x/": "allow",
        "http://good.org?.bad.org/x/": "allow",
        "http://bad.org/X/": "allow",
    }
    pages_df = spark.createDataFrame(
        [(url, url) for url in urls], "page_id string, url string"
    )
    assert_rows_equal(
        apply_url_rules(pages_df, site_rules([("block", "bad.org", "/x/")])).select(
            "page_id", "verdict"
        ),
        urls.items(),
    )


def test_handles_ties_duplicate_rows_column_name_collisions_and_empty_rules(spark):
    rows = [(None, "x://h/p", "mine", "mine")] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, host string, key string"
    )
    rules = [UrlRule("review", "**", "first"), UrlRule("block", "**", "second")]
    assert_rows_equal(
        apply_url_rules(pages_df, rules),
        [(None, "h", "/p", "first", "**", "review")] * 2,
    )
    assert_rows_equal(
        apply_url_rules(pages_df, [], otherwise="block"),
        [(None, "h", "/p", None, None, "block")] * 2,
    )
