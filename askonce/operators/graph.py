"""Graph traversal as iterative joins. Each step is written to shared storage to truncate lineage."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askonce.operators.skew import (
    SaltedJoiner,
    join_with_skew_handling,
    materialize_if_large,
)
from askonce.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(source, target)`` to ``root``, its component's minimum node.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", so a chain of n nodes takes about log n
    iterations, and no step collects all of a node's neighbours in one task.
    """
    links, metrics = materialize_with_metrics(
        edges.selectExpr(
            "greatest(source, target) AS node", "least(source, target) AS root"
        )
        .filter("node != root")
        .distinct(),
        moved=F.count("*"),
    )
    while metrics["moved"]:
        links, metrics = materialize_with_metrics(
            _small_star(materialize_if_large(_large_star(links))),
            moved=F.count_if("moved"),
        )
    return links.select("node", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's root with the minimum node that the root links to, if any."""
    min_roots = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return (
        join_with_skew_handling(
            links.select("node", "root"), min_roots, ["root"], spread_by="node"
        )
        .groupBy("node", F.coalesce("lowest", "root").alias("root"))
        .agg(F.expr("bool_or(lowest IS NOT NULL) AS moved"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's minimum root, and link its other roots to that one."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        join_with_skew_handling(links, min_roots, ["node"], spread_by="root")
        .groupBy(F.expr("if(root = lowest, node, root) AS node"), F.col("lowest"))
        .agg(F.expr("bool_or(moved OR root != lowest) AS moved"))
        .withColumnRenamed("lowest", "root")
    )


def propagate_labels(
    edges: DataFrame,
    seeds: DataFrame,
    hub_edges: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Propagate seed labels with a multi-source breadth-first search.

    ``edges`` holds ``(source, target)`` in both directions and ``seeds`` one ``(node, label)`` per
    node. Returns each reachable ``node``, its ``hops`` and the minimum ``label`` among the nearest
    seeds. A seed counts as one hop from itself.

    ``hub_edges`` holds the edges into and out of hubs. Passing through a hub counts as one hop.
    """
    propagate = _make_propagator(edges)
    hub_propagators = [_make_propagator(df) for df in hub_edges or ()]
    frontier = seeds
    recent_levels = [seeds.withColumn("hops", F.lit(1))]
    levels = []
    while True:
        hops = len(levels) + 1
        messages = propagate(frontier)
        if hub_propagators:
            hub_labels = (
                hub_propagators[0](frontier)
                .groupBy("node")
                .agg(F.min("label").alias("label"))
            )
            messages = messages.union(hub_propagators[1](hub_labels))
        nearest = (
            _balanced_union([messages.withColumn("hops", F.lit(hops)), *recent_levels])
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("hops").alias("hops"))
        )
        frontier = materialize(nearest.filter(f"hops = {hops}"))
        levels.append(frontier)
        if frontier.isEmpty():
            return _balanced_union(levels)
        # Adjacent nodes are at most one level apart, so earlier levels cannot be revisited.
        recent_levels = levels[-2:]


def _make_propagator(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sends each ``(node, label)`` along the node's outgoing edges."""
    joiner = SaltedJoiner(edges, ["source"], spread_by="target")

    def propagate(labels: DataFrame) -> DataFrame:
        messages = joiner.join(
            edges, labels.selectExpr("node AS source", "label"), "inner"
        )
        return messages.selectExpr("target AS node", "label")

    return propagate


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to avoid a deeply nested query plan."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return _balanced_union(dfs[:middle]).unionByName(_balanced_union(dfs[middle:]))
