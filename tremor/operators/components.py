"""Connected components of an edge list, as alternating large-star and small-star rounds.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): each round is a grouped minimum and a join, it needs
O(log^2 n) rounds, and the edges of a node with very many neighbours are spread
over tasks (see ``skew.with_group_values``).
Each round is checkpointed to the shared folder, so lineage stays short and a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.skew import with_group_values
from tremor.session import shared_dir

log = logging.getLogger(__name__)

MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (
        with_group_values(both, "src", "dst", m=(F.min("dst"), F.min))
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(
        F.col("u") != F.col("v"))
    # The edge to the smallest neighbour stays; every other neighbour moves to that one.
    return (
        with_group_values(oriented, "u", "v", m=(F.min("v"), F.min))
        .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("src"),
                F.col("m").alias("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every leaf hangs off exactly one root and no root is a leaf.

    One grouped pass over the edge endpoints: per node, the number of edges in
    which it is the larger end (a leaf) and whether it is ever the smaller end (a root).
    """
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.greatest("src", "dst").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("root")),
            F.struct(F.least("src", "dst").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("root")),
        )).alias("e")
    ).select("e.*")
    per_node = ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root"))
    bad = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("root") == 1)))
    return bad.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; the component label is its smallest node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type. Edge direction is ignored; isolated nodes label themselves.
    """
    shared_dir(nodes.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    rounds = 0
    while not _is_star_forest(current):
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError("connected components did not converge")
        current = _small_star(_large_star(current)).checkpoint()
    log.info("connected components converged after %d rounds", rounds)
    labels = current.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
    return (
        nodes.select("node").distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
