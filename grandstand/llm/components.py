"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, xxhash64

from grandstand.operators.joins import allow_skew_split
from grandstand.sources.tables import create_empty_df
from grandstand.sources.workspace import materialize_columns


def _node_priority(node_col: str) -> Column:
    # Order by hash so that a chain of ascending ids contracts as fast as any other.
    return struct(xxhash64(node_col).alias("draw"), col(node_col).alias("node"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each connected ``node`` and the smallest id in its ``component``.

    Each node merges into whichever of itself and its neighbours comes first in hash order, until no edges remain. Each
    iteration uses aggregations and joins, so a node or component of any size is distributed across tasks.
    """
    edges = (
        pairs.toDF("node", "other")
        .unionByName(pairs.toDF("other", "node"))
        .filter("node != other")
    )
    merges = []
    while not edges.isEmpty():
        leader = least(_node_priority("node"), F.min(_node_priority("other")))["node"]
        leaders = materialize_columns(edges.groupBy("node").agg(leader.alias("leader")))
        merges.append(leaders)
        # Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
        for _ in range(2):
            edges = (
                edges.join(leaders, "node")
                .select("other", "leader")
                .toDF("node", "other")
            )
        edges = materialize_columns(edges.filter("node != other").distinct())
    if not merges:
        return create_empty_df(pairs.sparkSession, "node long, component long")

    members = merges.pop()
    for previous_leaders in reversed(merges):
        joined = previous_leaders.join(
            members.toDF("leader", "last_leader"), "leader", "left"
        )
        members = joined.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    members = materialize_columns(members)
    component_ids = members.groupBy("leader").agg(F.min("node").alias("component"))
    return members.join(allow_skew_split(component_ids), "leader").select(
        "node", "component"
    )
