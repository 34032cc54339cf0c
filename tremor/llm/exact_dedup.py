"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own bytes say so (a hash of the last eight bytes), so
equal texts get equal chunks. Each chunk gets an identifier, and a text becomes
its *recipe*: the ordered list of its chunk identifiers. Texts are equal when
their recipes are, so only recipes are shuffled, never the texts. Identifiers are
verified first: one that stands for two different chunks makes the job cut again
with identifiers twice as long.
"""

from __future__ import annotations

import hashlib
import logging

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import keep_documents, map_batches, stored, text_values

log = logging.getLogger(__name__)

#: Texts up to this many bytes are one chunk; longer ones are cut about every 4 KB.
WHOLE_BYTES = 4096
#: Chunks never exceed this, even in text without cut places.
MAX_CHUNK_BYTES = 1 << 16
#: Identifier length in bytes.
ID_BYTES = 16


def chunk_bounds(text: bytes, whole: int = WHOLE_BYTES, longest: int = MAX_CHUNK_BYTES) -> list[int]:
    """End offsets of the chunks of ``text``; they depend on its bytes alone."""
    if not text:
        return []
    if len(text) <= whole:
        return [len(text)]
    windows = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    cuts = np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52) == 0) + 8
    bounds, last = [], 0
    for cut in [*cuts.tolist(), len(text)]:
        while cut - last > longest:
            last += longest
            bounds.append(last)
        if cut > last:
            bounds.append(cut)
            last = cut
    return bounds


def chunk_recipes(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Per row: ``doc_id``, ``text_sha256``, ``recipe`` and ``chunks`` (identifier and SHA-256 of each)."""
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        shas, recipes, chunks = [], [], []
        for text in text_values(batch.column(1)):
            start, parts = 0, []
            for end in chunk_bounds(text):
                chunk = text[start:end]
                name = b"".join(xxhash.xxh3_128_digest(chunk, seed) for seed in range(-(-id_bytes // 16)))[:id_bytes]
                parts.append({"id": name, "digest": hashlib.sha256(chunk).digest()})
                start = end
            shas.append(hashlib.sha256(text).hexdigest())
            recipes.append(b"".join(p["id"] for p in parts))
            chunks.append(parts)
        kind = pa.list_(pa.struct([("id", pa.binary()), ("digest", pa.binary())]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(shas), pa.array(recipes, pa.binary()), pa.array(chunks, kind)],
            ["doc_id", "text_sha256", "recipe", "chunks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut,
                       f"doc_id {kind}, text_sha256 string, recipe binary, chunks array<struct<id: binary, digest: binary>>")


def _verified(recipes: DataFrame) -> bool:
    """Whether every chunk identifier stands for one content."""
    chunks = recipes.select(F.inline("chunks"))
    mixed = chunks.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b")
    return mixed.isEmpty()


def exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Columns: ``doc_id``, ``keep_id`` (largest doc_id of the group), ``group_size``,
    ``kept``, ``text_sha256``. A null text counts as empty. Rows repeated with the
    same doc_id count each in ``group_size`` and share their decision; null ids
    never stay when the group has another row.
    """
    while True:
        recipes = stored(chunk_recipes(docs, id_bytes), "chunk-recipes")
        if _verified(recipes):
            break
        id_bytes *= 2
        log.warning("two chunks share an identifier; cutting again with %d bytes each", id_bytes)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("_keep"), F.count("*").alias("_size"))
    # Most texts occur once: only the groups of copies are joined back. They are read
    # from storage, so that a join partition swelled by one large group can be split.
    copies = stored(groups.where("_size > 1"), "copy-groups")
    return recipes.join(copies, "recipe", "left").select(
        "doc_id",
        F.coalesce("_keep", "doc_id").alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.coalesce("_keep", "doc_id"), F.col("_keep").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id."""
    return keep_documents(docs, lambda rows: exact_duplicates(rows).where("kept"))
