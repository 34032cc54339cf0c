"""Helpers shared by the corpus operators: table scans, Arrow batches, words and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremor.session import run_dir, ship_package

#: Word separators: space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: The same words as a Spark (Java) regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at once, so that temporary arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 18

#: Bytes of a batch given to a step at once whose results are as large as its texts.
PART_BYTES = 1 << 21


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; splits rows the same way on every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor then repeats only what follows.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of equally many rows, about ``most_bytes`` each; a slice has one row at least."""
    rows = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | StructType, most_bytes: int | None = None) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df``; empty batches and ``None`` results are skipped.

    With ``most_bytes``, a batch is handed over in parts of about that size, so that the values
    and results of one part are in memory at a time, not those of thousands of texts.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, most_bytes or max(1, batch.nbytes)):
                out = function(part)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def text_values(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together hold about ``limit`` bytes; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Bit mixer for 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``texts`` with A-Z lower-cased: begins and ends, running hash sums, and each text's first word's index."""
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[data]))
    begin, end = edges[0::2] + 1, edges[1::2] + 1
    sums = np.cumsum(_BYTE_CODES[data] * _power_tables(len(data))[0][:len(data)])
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    return begin, end, sums, np.searchsorted(begin, np.concatenate(([0], np.cumsum(lengths))) + 1)


def span_hashes(begin: np.ndarray, end: np.ndarray, sums: np.ndarray) -> np.ndarray:
    down = _power_tables(len(sums))[1]
    return mix((sums[end - 1] - sums[begin - 1]) * down[begin] + (end - begin).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of ``texts`` with A-Z lower-cased, and each text's first word's index.

    The second array has one more entry than ``texts``: text ``i`` owns the
    hashes from ``starts[i]`` to ``starts[i + 1]``.
    """
    begin, end, sums, starts = text_words(texts)
    return span_hashes(begin, end, sums), starts


def prefix_hashes(texts: list[bytes], lengths: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of the first ``n`` bytes of each longer word, with the index of their text."""
    begin, end, sums, starts = text_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    yield span_hashes(begin, end, sums), rows
    for n in lengths:
        longer = end - begin > n
        yield mix(span_hashes(begin[longer], begin[longer] + n, sums) + np.uint64(n)), rows[longer]


#: Column that tells rows apart while documents are filtered or mixed.
ROW = "_tremor_row"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``ROW`` that no two rows share: doc_id, if it is never null or repeated.

    Otherwise the rows are numbered by doc_id, null first, and stored, so that different
    texts under one id, or without any, stay documents of their own.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    order = ["doc_id", F.xxhash64("text")]  # the text spreads the rows of a frequent id
    return stored(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id()),
                  "numbered-documents")


def keep_documents(docs: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept(docs)``, decided row by row.

    ``kept`` is given ``doc_id``, unique and never null, and ``text``.
    """
    rows = with_row_ids(docs)
    wanted = kept(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW))
    return rows.join(wanted, ROW, "left_semi").select(*docs.columns)
