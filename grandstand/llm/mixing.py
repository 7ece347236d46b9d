"""Weighted sampling of sources to match a target mixture.

The corpus is modelled as a domain > language > source tree, and a token budget is allocated top-down by weight. Budget
that exceeds a node's capacity is redistributed to its siblings first, and any remainder to its parent's siblings.
Each leaf then samples its documents in seeded, shuffled epochs until its budget is met. Only ids and token counts are
sorted; the full documents are selected map-side.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from grandstand.llm.rows import unpack_row, pack_row
from grandstand.llm.sweeps import with_exclusive_prefix_sum
from grandstand.llm.text import collection_literal, count_words, text_or_empty
from grandstand.operators.joins import enrich_salted
from grandstand.sources.workspace import materialize_columns

LEAF_SALTS = 64


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration. Weights are relative to siblings and default to 1; a weight of 0 excludes a branch.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each leaf is capped
    at ``max_epochs`` times its token count.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def _leaf_path(mixture: Mixture) -> Column:
    domain = collection_literal(dict(mixture.domain_of_source), "map<string, string>")[
        col("source")
    ]
    return array(coalesce(domain, lit(mixture.other_domain)), "lang", "source").alias(
        "path"
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children in proportion to weight, capped at capacity (water-filling)."""
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(capacity / weight, "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Each candidate level is the tokens per unit weight if all preceding siblings are at capacity. The maximum applies.
    remaining_tokens = (
        col("parent_budget") - F.sum(capacity).over(running_window) + capacity
    )
    remaining_weight = greatest(
        F.sum(weight).over(sibling_window)
        - F.sum(weight).over(running_window)
        + weight,
        weight,
    )
    fill_level = F.max("level").over(sibling_window)
    levels = children.withColumn("level", remaining_tokens / remaining_weight)
    shares = levels.withColumn("share", least(capacity, fill_level * weight))
    # Round the running total instead of each share to preserve the overall sum.
    cumulative = shares.withColumn(
        "reached", F.round(F.sum("share").over(running_window)).cast("long")
    )
    budget = col("reached") - lag("reached", default=0).over(
        sibling_window.orderBy(capacity / weight, "path")
    )
    return cumulative.select("path", least(capacity, budget).alias("budget"))


def plan_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` (domain, language, source) and ``available`` tokens.

    The budgets sum to the mixture's budget or the tree's total capacity, whichever is smaller.
    """
    weights_by_level = (
        mixture.domain_weights,
        mixture.language_weights,
        mixture.source_weights,
    )
    weights = [
        coalesce(
            collection_literal(dict(weight_map), "map<string, double>")[
                col("path")[depth]
            ],
            lit(1.0),
        )
        for depth, weight_map in enumerate(weights_by_level)
    ]
    capacity = floor(col("available") * mixture.max_epochs)
    eligible = leaves.filter(least(*weights) > 0).withColumn("capacity", capacity)
    total = coalesce(
        lit(mixture.total_tokens),
        F.round(F.sum("available") * mixture.corpus_share).cast("long"),
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total.alias("budget")
    )
    for depth, weight in enumerate(weights):
        children = eligible.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        weighted_children = children.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        nodes = _allocate_sibling_budgets(
            weighted_children.join(nodes.toDF("parent", "parent_budget"), "parent")
        )
    return leaves.join(nodes, "path", "left").fillna({"budget": 0})


def mix_sources(
    documents: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``epoch`` (zero-based) and ``n_tokens``.

    ``n_tokens`` defaults to the word count. Each leaf contributes as many full epochs as fit its budget, then the
    shortest prefix of the next epoch that meets it, so it overshoots by less than one document. The result is
    deterministic for a given seed, regardless of row order or partitioning.

    Null and empty texts have no tokens and are never selected; long texts are never truncated. A null language or
    source is a separate node with weight 1. Rows with the same id, including null, tie in every epoch and are sampled
    together. Empty input yields empty output. Other columns pass through; the three named above are overwritten.
    """
    token_count = (
        count_words(text_or_empty()) if n_tokens is None else n_tokens.cast("long")
    )
    rows = documents.select(
        _leaf_path(mixture), "doc_id", token_count.alias("n_tokens"), pack_row()
    )
    doc_sizes = materialize_columns(rows.drop("row")).filter(col("n_tokens") > 0)
    leaves = materialize_columns(
        plan_budgets(
            doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("available")), mixture
        ).select(
            "path",
            expr("budget div available").alias("whole_epochs"),
            expr("budget % available").alias("rest"),
        )
    )

    # Seeded sort key that orders documents within their leaf's final, partial epoch.
    sort_key = struct(
        xxhash64(lit(mixture.seed), "whole_epochs", "doc_id").alias("draw"), "doc_id"
    )
    candidates = (
        enrich_salted(doc_sizes, leaves, "path", LEAF_SALTS)
        .filter(col("rest") > 0)
        .withColumn("turn", sort_key)
    )
    prefix_sums = with_exclusive_prefix_sum(
        candidates, ["path", "turn"], "n_tokens", "before"
    )
    leaf_offsets = materialize_columns(
        prefix_sums.groupBy("path").agg(F.min("before").alias("leaf_start"))
    )
    cutoff_keys = (
        enrich_salted(prefix_sums, leaf_offsets, "path", LEAF_SALTS)
        .filter(col("before") - col("leaf_start") < col("rest"))
        .groupBy("path")
        .agg(F.max("turn").alias("last_turn"))
    )

    leaf_cutoffs = materialize_columns(leaves.join(cutoff_keys, "path", "left"))
    n_epochs = col("whole_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    epochs = when(
        (n_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0), (n_epochs - 1).cast("int")),
    )
    selected = enrich_salted(rows, leaf_cutoffs, "path", LEAF_SALTS).withColumn(
        "epoch", explode(epochs)
    )
    return unpack_row(
        selected, domain=col("path")[0], epoch=col("epoch"), n_tokens=col("n_tokens")
    )
