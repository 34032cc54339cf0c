"""Aggregates of a group joined back to its rows, with hot groups spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of one group are dealt.
PARTS = 64


def with_group_values(rows: DataFrame, key: str, spread_by: str,
                      **values: tuple[Column, Callable[[str], Column]]) -> DataFrame:
    """``rows`` with aggregates of their ``key`` group added as columns.

    A plain join on ``key`` sends all rows of a hot group to one task, and adaptive
    execution does not split it, since the other side is an aggregate on the same key.
    Here a group's rows are dealt by a hash of ``spread_by`` into parts. The group's
    values are copied once to each part that has rows, so small groups are not
    multiplied. ``values`` gives, per new column, the aggregate of one part and the
    function that merges the parts. Rows with a null ``key`` are left out.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    partial = parts.groupBy(key, "_part").agg(*[part.alias(name) for name, (part, _) in values.items()])
    total = partial.groupBy(key).agg(
        *[merge(name).alias(name) for name, (_, merge) in values.items()], F.collect_set("_part").alias("_parts"))
    return parts.join(total.select(key, *values, F.explode("_parts").alias("_part")), [key, "_part"]).drop("_part")
