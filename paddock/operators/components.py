"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from paddock.operators.joins import lookup
from paddock.session import materialize

CHECKPOINT_INTERVAL = 6


def to_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Convert (`a`, `b`) pairs to deduplicated undirected edges, dropping self-loops."""
    return (
        pairs.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as (`node`, `neighbour`) rows."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by one of the component's nodes.

    `edges` must come from `to_undirected_edges` and is read several times. Each iteration merges every node
    into whichever of itself and its neighbours has the smallest hash, which removes a constant fraction of the
    nodes even from a long chain. This takes O(log n) iterations, each on a smaller graph. A high-degree node
    costs one partial aggregate per partition; its neighbours are never collected.
    """
    contractions = []
    labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    while not edges.isEmpty():
        merge_targets = materialize(
            _select_merge_targets(edges, seed=len(contractions)), "components"
        )
        contractions.append(merge_targets)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                merge_targets.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = edges.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = materialize(to_undirected_edges(edges), "components")

    # Propagate labels back through the contractions. A target with no remaining edges is its own component.
    for step, merge_targets in enumerate(reversed(contractions), 1):
        labelled_df = lookup(
            merge_targets, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = labelled_df.select(
            "node", coalesce("component", "target").alias("component")
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == len(contractions):
            labels = materialize(labels, "components")
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("holder")
        )

    min_neighbours = (
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(F.min(hash_priority("neighbour")).alias("best"))
    )
    return min_neighbours.select(
        "node", least("best", hash_priority("node"))["holder"].alias("target")
    )
