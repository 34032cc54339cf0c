"""Hot groups: values joined back to rows, and components with one node in most edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from tremor.operators.components import connected_components
from tremor.operators.skew import PARTS, with_group_values


def test_group_values_reach_every_row(spark):
    rows = spark.createDataFrame(
        [("hot", i) for i in range(1000)] + [("cold", 5), ("cold", 5), (None, 1)], "k string, v int")
    got = with_group_values(rows, "k", "v", low=(F.min("v"), F.min), n=(F.count(F.lit(1)), F.sum))
    counts = {tuple(r) for r in got.groupBy("k", "low", "n").count().collect()}
    assert counts == {("hot", 0, 1000, 1000), ("cold", 5, 2, 2)}


def test_hot_group_is_dealt_over_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20000).select(F.lit(0).alias("k"), F.col("id").alias("v"))
        got = with_group_values(rows, "k", "v", low=(F.min("v"), F.min))
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 20000 and PARTS > 8
    assert max(sizes) < 10000


def test_star_and_chain_components(spark):
    star = [(0, i) for i in range(1, 500)]
    chain = [(i, i + 1) for i in range(1000, 1040)]
    edges = spark.createDataFrame(star + chain, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*range(500), *range(1000, 1041), 2000]], "node long")
    sizes = {r["component"]: r["count"] for r in connected_components(nodes, edges).groupBy("component").count().collect()}
    assert sizes == {0: 500, 1000: 41, 2000: 1}
