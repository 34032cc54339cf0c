"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots, one block of words each. Slot ``k`` takes the golden-ratio
point ``frac(k * 0.618...)`` and the source whose stretch of the cumulative targets
holds that point, so every run of slots keeps the target weights closely. The slots
of a source are numbered in order and joined to its blocks: its documents in hashed
order, laid end to end and cut every ``block_words`` words. A source that runs out
starts over, at most ``max_passes`` times. The slots that a source lacks to reach its
target, such as all those of a very small one, follow at the end, and its last block is
cut at the target.

Running sums are taken in stretches with one carry row each, so a source that holds
most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.common import ROW, WORD, stored, with_row_ids

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 64

_GOLDEN = 0.6180339887498949
#: frac(2**20 * golden ratio), to keep the points of very late slots exact.
_GOLDEN_FAR = (2 ** 20 * 6180339887498948482045868343656 % 10 ** 31) / 10 ** 31
_CELLS = 1024
_DOC_STRETCHES = 1024
_SLOT_STRETCH = 65536


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MAX_PASSES) -> DataFrame:
    """Per source: ``place`` (order by code point, null last), ``source_size`` and ``target``, in words.

    The targets share ``share`` times all words by weight. None exceeds ``most``
    times its source's words; what that cuts off is shared again by weight. This
    works on one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    per_source = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("_w", weight).withColumn("_cap", F.col("source_size") * float(most))
    )
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), "place")
    # With the first sources at their caps, the others get this much per unit of weight.
    # It is largest exactly when all sources that reach their cap are among the first.
    rest = F.sum("source_size").over(everything) * share - F.sum("_cap").over(by_cap) + F.col("_cap")
    weight_left = F.sum("_w").over(everything) - F.sum("_w").over(by_cap) + F.col("_w")
    level = per_source.withColumn("_level", rest / weight_left)
    return level.select("source", "place", "source_size", F.least(
        "_cap", F.max("_level").over(everything) * F.col("_w")).alias("target"))


def _running_sum(df: DataFrame, stretch: Column, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of the same ``place``."""
    rows = df.withColumn("_stretch", stretch).withColumn("_value", value)
    inside = Window.partitionBy("place", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy("place", "_stretch").agg(F.sum("_value").alias("_total"))
    before = F.sum("_total").over(Window.partitionBy("place").orderBy("_stretch")) - F.col("_total")
    carry = totals.select("place", "_stretch", before.alias("_carry"))
    return (rows.withColumn("_inside", F.sum("_value").over(inside) - F.col("_value"))
            .join(carry, ["place", "_stretch"])
            .withColumn(name, F.col("_carry") + F.col("_inside"))
            .drop("_stretch", "_value", "_inside", "_carry"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``place`` of its source and ``rank`` among that source's slots."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = spark.range(-(-int(total) // block_words)).withColumnRenamed("id", "slot")
    point = (F.floor(F.col("slot") / 2 ** 20) * _GOLDEN_FAR + F.col("slot") % 2 ** 20 * _GOLDEN) % 1.0
    slots = slots.withColumn("_point", point).withColumn("_cell", F.floor(F.col("_point") * _CELLS))
    end = F.sum("target").over(Window.orderBy("place"))
    spans = targets.where("target > 0").select(
        "place", ((end - F.col("target")) / total).alias("_from"),
        F.when(F.lead("place").over(Window.orderBy("place")).isNull(), 1.0).otherwise(end / total).alias("_to"),
    ).withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_from") * _CELLS), F.least(F.floor(F.col("_to") * _CELLS), F.lit(_CELLS - 1).cast("long")))))
    placed = slots.join(spans, "_cell").where("_point >= _from and _point < _to").select("slot", "place")
    return _running_sum(placed, F.floor(F.col("slot") / _SLOT_STRETCH), ["slot"], F.lit(1), "rank")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text (null: 0)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def _source_slots(targets: DataFrame, block_words: int) -> DataFrame:
    """What each slot takes: ``slot``, ``place``, ``pass``, ``block`` and ``limit``, the words used of that pass."""
    n_blocks, full = F.ceil(F.col("source_size") / block_words), F.floor(F.col("target") / F.col("source_size"))
    sources = targets.where("target > 0").select(
        "place", "source_size", n_blocks.alias("blocks"), full.alias("full"),
        F.floor(F.col("target") - full * F.col("source_size")).alias("rest"))
    sources = sources.withColumn("needed", F.col("full") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    scheduled = stored(schedule(targets, block_words), "slots")
    found = sources.join(scheduled.groupBy("place").agg(F.count("*").alias("n")), "place", "left")
    lacking = found.where("needed > coalesce(n, 0)").select(
        "place", F.explode(F.sequence(F.coalesce("n", F.lit(0)), F.col("needed") - 1)).alias("rank"))
    after, sources_seen = scheduled.agg(F.coalesce(F.max("slot"), F.lit(-1)) + 1).first()[0], targets.count()
    more = lacking.select((F.lit(after) + F.col("rank") * sources_seen + F.col("place")).alias("slot"), "place", "rank")
    slots = scheduled.select("slot", "place", "rank").unionByName(more).join(sources, "place").where("rank < needed")
    in_pass = F.floor(F.col("rank") / F.col("blocks"))
    return slots.select("slot", "place", in_pass.alias("pass"), (F.col("rank") % F.col("blocks")).alias("block"),
                        F.when(in_pass == F.col("full"), F.col("rest")).otherwise(F.col("source_size")).alias("limit"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of all rows of ``docs``: ``(documents, pieces)``.

    ``documents`` has one row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``place`` and ``start``, its first word's position
    in its source's hashed order. ``pieces`` says what each slot takes: ``slot``,
    ``place``, ``start``, ``pass``, ``first_word`` and ``end_word`` (exclusive).
    Documents without words have no pieces. Null sources form a source of their own.
    """
    sizes = stored(document_sizes(docs), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, max_passes), "source-targets")
    known = targets.withColumnRenamed("source", "_source")
    placed = sizes.join(known, sizes["source"].eqNullSafe(known["_source"])).drop("_source")
    placed = placed.withColumn("_order", F.xxhash64("doc_id"))
    stretch = F.shiftrightunsigned("_order", 64 - _DOC_STRETCHES.bit_length() + 1)
    documents = stored(_running_sum(placed, stretch, ["_order", "doc_id", "size"], F.col("size"), "start").drop("_order"),
                       "placed-documents")

    slots = _source_slots(targets, block_words)
    end = F.col("start") + F.col("size")
    blocks = documents.where("size > 0").select("place", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    pieces = blocks.join(slots, ["place", "block"]).select(
        "slot", "place", "start", "pass",
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).alias("first_word"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("start"), F.col("limit") - F.col("start")).alias("end_word"))
    return documents, pieces.where("first_word < end_word")


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of it."""
    documents, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("place", "start").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("_taken"))
    # A document without words shares its start with the next one, but takes nothing.
    return documents.join(taken, ["place", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, in the columns of ``docs``: a row for each pass that takes words of a document.

    The last document that a source's final pass reaches is cut after the last word
    taken. Every row counts as a document of its own, also where doc_ids repeat.
    """
    rows = with_row_ids(docs)
    documents, pieces = mix_sources(rows.select(F.col(ROW).alias("doc_id"), "source", "text"), **options)
    passes = pieces.groupBy("place", "start", "pass").agg(F.max("end_word").alias("end"))
    taken = documents.where("size > 0").join(passes, ["place", "start"]).select(
        F.col("doc_id").alias(ROW), F.struct("end", "size").alias("_tremor_taken"))
    gap = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    end = F.col("_tremor_taken.end")
    cut = F.array_join(F.slice(F.split("text", gap), F.lit(1), end.cast("int")), "")
    text = F.when(end < F.col("_tremor_taken.size"), cut).otherwise(F.col("text"))
    return rows.join(taken, ROW).select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
