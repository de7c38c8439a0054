"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes regardless of topology, so even a long chain needs only O(log n) iterations, whereas
label propagation would need one per edge. Iterations use aggregations and salted joins, so even a node with a third
of all edges never has them shuffled to a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelmart.operators.frames import create_empty_df
from reelmart.operators.skew import find_hot_keys, salted_join
from reelmart.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node linked to another, labelling each component with its smallest node id.

    ``edges`` has the bigint columns ``a`` and ``b``. Edges with a null endpoint are ignored.
    """
    labels = component_labels(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return salted_join(labels, min_nodes, "component").selectExpr(
        "node", "lowest AS component"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, but label each component with the node it was contracted into."""
    merge_maps = []
    while not (edges := _simplify_edges(edges)).isEmpty():
        merge_maps.append(materialize(_merge_targets(edges, seed=len(merge_maps))))
        edges = _contract(edges, merge_maps[-1])
    if not merge_maps:
        return create_empty_df(edges.sparkSession, "node bigint, component bigint")
    labels = merge_maps.pop().withColumnRenamed("target", "component")
    for merge_map in reversed(merge_maps):
        joined = salted_join(
            merge_map, labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS target"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, xxhash64(target, {seed})) AS target")
    )


def _contract(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("a", "b"):
        joined = salted_join(
            contracted,
            merge_map.withColumnRenamed("node", endpoint),
            endpoint,
            hot=find_hot_keys(edges, endpoint),
        )
        contracted = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return contracted
