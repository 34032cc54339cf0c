"""Previous-row lookup that stays distributed when one partition key is hot.

``lag()`` over ``Window.partitionBy(key)`` sends every row of a key to one
task. Here rows are cut into ranges of the ordering column; ``lag`` runs
within each (key, range), and the first row of a range takes the last row of
the nearest earlier non-empty range, found on one small summary row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                 range_size: int = 65536) -> DataFrame:
    """``df`` with ``prev_<order>`` and ``prev_<v>`` for each value column.

    The previous row is the one with the greatest ``order`` below the row's,
    among rows with the same ``keys``. ``order`` must be an integer column
    unique within each key.
    """
    keys = list(keys)
    bucket = F.floor(F.col(order) / range_size).alias("_bucket")
    rows = df.select("*", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    prev_cols = [order, *values]
    within = rows.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in prev_cols],
    )
    last = F.max(F.struct(*[F.col(c) for c in prev_cols]))
    summary = rows.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carried = summary.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = within.join(carried, [*keys, "_bucket"], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col(f"_in_{order}").isNotNull(), F.col(f"_in_{c}"))
            .otherwise(F.col("_carry").getField(c)).alias(f"prev_{c}")
            for c in prev_cols
        ],
    )
    return out
