"""Rank correlation of measurements, with ranks found on many tasks at once."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.session import shared_dir

MEASUREMENTS = ("magnitude", "significance_score", "depth_km", "stations_count")


def running_total(rows: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the rows of the same keys with a smaller ``order``.

    The rows are cut into ranges of keys and ``order``, which Spark places on separate tasks;
    each range then starts from the total of those before it, one summary row each. ``order``
    must be unique within its keys.
    """
    shared_dir(rows.sparkSession)
    # Stored, as the ranges must stay the same in both uses.
    ranged = rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(*keys, "_range").orderBy(order)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_total"))
    carried = totals.select(*keys, "_range", (
        F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_total")).alias("_carry"))
    return (ranged.withColumn("_inside", F.sum(value).over(inside) - F.col(value)).join(carried, [*keys, "_range"])
            .withColumn("before", F.col("_carry") + F.col("_inside")).drop("_range", "_inside", "_carry"))


def rank_correlations(staged: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Spearman's rank correlation of every pair of ``columns``, over the rows that have both values.

    Equal values share the mean of their ranks. The correlation is null for fewer than two
    rows or where a column is constant. Rows are first counted by their pair of values, so
    a value that most rows share is ranked and joined once per partner value, not per row.
    """
    pairs = list(itertools.combinations(columns, 2))
    values = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                       for i, (a, b) in enumerate(pairs)])
    shared_dir(staged.sparkSession)
    joint = (staged.select(F.explode(values).alias("_v")).select("_v.*").where("x is not null and y is not null")
             .groupBy("pair", "x", "y").agg(F.count("*").alias("n")).checkpoint())
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("value")) for side in ("x", "y")]))
    single = joint.select("pair", "n", sides.alias("_s")).groupBy("pair", "_s.side", "_s.value").agg(F.sum("n").alias("n"))
    # Ranks are taken as distances from their mean, which is half the number of rows and one.
    total = joint.groupBy("pair").agg(F.sum("n").alias("total"))
    ranks = running_total(single, ["pair", "side"], "value", "n").join(F.broadcast(total), "pair").select(
        "pair", "side", "value", (F.col("before") + F.col("n") / 2 - F.col("total") / 2).alias("rank"))

    def ranked(side: str) -> DataFrame:
        return ranks.where(F.col("side") == side).select("pair", F.col("value").alias(side), F.col("rank").alias(f"rank_{side}"))

    def products(a: str, b: str) -> Column:
        return F.sum(F.col("n") * F.col(a) * F.col(b))

    sums = joint.join(ranked("x"), ["pair", "x"]).join(ranked("y"), ["pair", "y"]).groupBy("pair").agg(
        F.sum("n").alias("n"), products("rank_x", "rank_y").alias("xy"),
        products("rank_x", "rank_x").alias("xx"), products("rank_y", "rank_y").alias("yy"))
    names = staged.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                                "pair int, first_column string, second_column string")
    spread = F.sqrt("xx") * F.sqrt("yy")
    return names.join(sums, "pair", "left").select(
        "first_column", "second_column", F.coalesce("n", F.lit(0)).alias("n"),
        F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / spread))).alias("rank_correlation"))
