"""Connected components by randomized contraction.

In each iteration, every node points to the neighbor, or itself, with the smallest hash. Following
two such pointers gives the node's leader, and the graph is contracted onto the leaders. This
removes a constant fraction of the nodes regardless of topology, so even a long chain needs only a
logarithmic number of iterations, each on less data than the last (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from stallwise.operators.joins import Lookup, join_lookup
from stallwise.sources.scratch import stage, stage_result


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        least(src_col, dst_col).alias("low"),
        greatest(src_col, dst_col).alias("high"),
    ]
    return stage(
        edges.filter(col(src_col) != col(dst_col)).select(endpoints).distinct()
    )


def _elect_leaders(edges: DataFrame, iteration: int) -> Lookup:
    endpoints = array("low", "high")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "choice", explode(endpoints)
    )
    pointer = min_by("choice", xxhash64(lit(iteration), "choice"))
    pointers = Lookup(candidates.groupBy("node").agg(pointer.alias("next")), ["node"])
    leaders = pointers.attach(pointers.rows, names={"node": "next", "next": "leader"})
    return Lookup(leaders.select("node", "leader"), ["node"])


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with an edge to another node, and its ``component`` representative.

    Node ids are integers, and edges are undirected.
    """
    return stage_result(
        lambda: _contract_and_expand(_normalize_edges(edges, src_col, dst_col))
    )


def _contract_and_expand(edges: DataFrame) -> DataFrame:
    leader_lookups: list[Lookup] = []
    while not leader_lookups or not edges.isEmpty():
        leaders = _elect_leaders(edges, len(leader_lookups))
        leader_lookups.append(leaders)
        for endpoint in ("low", "high"):
            edges = leaders.attach(
                edges, names={"node": endpoint, "leader": f"{endpoint}_leader"}
            )
        edges = _normalize_edges(edges, "low_leader", "high_leader")

    # Expand in reverse order so that the large first lookup is joined only once. Only a large
    # lookup can have enough nodes under one leader for skew to overload a task.
    components = leader_lookups.pop().rows.toDF("node", "component")
    for lookup in reversed(leader_lookups):
        leader_components = components.toDF("leader", "component")
        if lookup.is_small:
            joined = lookup.rows.join(leader_components, "leader", "left")
        else:
            joined = join_lookup(lookup.rows, leader_components, ["leader"], "left")
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components
