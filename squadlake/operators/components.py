"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into its leader, the node with the smallest hash within two hops,
and continues on the contracted graph. The graph shrinks by a constant factor regardless of
topology, so even a long chain takes a logarithmic number of iterations, each cheaper than the last.
A star graph takes one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators.lookup import join_lookup
from squadlake.workspace import SizedFrame, materialize_with_size, pin_as_table

_PROPAGATION_HOPS = 2


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return node, component and size for ``nodes`` (node) and undirected ``edges`` (a, b).

    Each component is identified by its smallest node ID.
    """
    leader_maps = []
    graph = _normalize_edges(edges, "a", "b")
    while graph.n_rows:
        labelled_edges = graph.rows.withColumns(
            {"a_leader": F.col("a"), "b_leader": F.col("b")}
        )
        for _ in range(_PROPAGATION_HOPS):
            leaders = materialize_with_size(
                _propagate_leaders(labelled_edges, seed=len(leader_maps))
            )
            labelled_edges = _with_leaders(graph.rows, leaders)
        leader_maps.append(leaders)
        graph = _normalize_edges(labelled_edges, "a_leader", "b_leader")

    singleton_defaults = {"component": F.col("node"), "size": F.lit(1).cast("long")}
    if not leader_maps:
        return nodes.withColumns(singleton_defaults)
    labels = _resolve_final_leaders(leader_maps).rows
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    connected_nodes = join_lookup(labels, components, ["leader"]).drop("leader")
    return nodes.join(connected_nodes, "node", "left").withColumns(
        {name: F.coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def _normalize_edges(edges: DataFrame, a_col: str, b_col: str) -> SizedFrame:
    canonical_edges = edges.where(F.col(a_col) != F.col(b_col)).select(
        F.least(a_col, b_col).alias("a"), F.greatest(a_col, b_col).alias("b")
    )
    return materialize_with_size(canonical_edges.distinct(), keep=pin_as_table)


def _propagate_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the leader with the smallest hash among its own and its neighbours' leaders."""

    def hash_leader(leader_col: str) -> Column:
        return F.xxhash64(F.lit(seed), leader_col)

    min_hash_leader = F.when(
        hash_leader("a_leader") < hash_leader("b_leader"), edges.a_leader
    ).otherwise(edges.b_leader)
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_leader("leader")).alias("leader")
    )


def _with_leaders(edges: DataFrame, leaders: SizedFrame) -> DataFrame:
    labelled_edges = edges
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.renamed(node=endpoint, leader=f"{endpoint}_leader")
        labelled_edges = join_lookup(
            labelled_edges, endpoint_leaders, [endpoint], skewed_like=edges
        )
    return labelled_edges


def _resolve_final_leaders(leader_maps: list[SizedFrame]) -> SizedFrame:
    """Resolve each node's final leader, composing the mappings in reverse to keep the joins small."""
    labels = leader_maps[-1]
    for leaders in reversed(leader_maps[:-1]):
        final_leaders = labels.renamed(leader="final").renamed(node="leader")
        joined = join_lookup(leaders.rows, final_leaders, ["leader"])
        labels = materialize_with_size(
            joined.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return labels
