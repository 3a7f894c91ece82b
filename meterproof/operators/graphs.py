"""Graph algorithms over meter links, with an iteration count logarithmic in the depth of the graph.

Each iteration is checkpointed to the shared folder to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.operators.skew import splittable_join


def find_roots(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``root`` of each ``node`` and the number of ``hops`` to it along ``parent`` links.

    ``parents`` has one row per node, and every non-null parent is itself a node. Both results are null
    for a node whose chain leads to a cycle. Uses pointer jumping, which doubles the distance covered per
    iteration. If an iteration resolves no new node, all remaining nodes must lead to cycles.
    """
    is_root = F.col("parent").isNull()
    paths = scratch.keep(
        parents.select(
            "node",
            F.coalesce("parent", "node").alias("reached"),
            (~is_root).cast("long").alias("hops"),
            is_root.alias("arrived"),
        )
    )
    unresolved_count = paths.filter(~F.col("arrived")).count()
    while unresolved_count:
        next_hops = paths.toDF("reached", "beyond", "more_hops", "arrives")
        extended_paths = (
            paths.filter(~F.col("arrived"))
            .join(next_hops, "reached")
            .select("node", "beyond", F.col("hops") + F.col("more_hops"), "arrives")
        )
        paths = scratch.keep(paths.filter("arrived").union(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("arrived")).count()
        if unresolved_count == previous_count:
            break
    return paths.select(
        "node",
        F.when(F.col("arrived"), F.col("reached")).alias("root"),
        F.when(F.col("arrived"), F.col("hops")).alias("hops"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least")
    )
    return splittable_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("node")).alias("is_member"),
        )
    )
    return degrees.filter(F.col("is_member") & (F.col("degree") > 1)).isEmpty()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` that is linked to another with its ``component``, identified by its minimum node.

    ``links`` is a two-column edge list. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the number of edges.
    """
    src, dst = links.columns
    edges = scratch.keep(
        links.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    centres = edges.select("other", "other").toDF("node", "other").distinct()
    return edges.union(centres).withColumnRenamed("other", "component")
