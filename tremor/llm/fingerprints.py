"""Document fingerprints that tell which passages two versions do not share.

A fingerprint is an invertible Bloom lookup table: every passage's digest is added to
four cells, each holding a count, a sum of digests and a sum of check values. The
cells of two versions are subtracted; what both have in common cancels out. Cells
left with a single digest are then peeled off one by one, which recovers the digests
that only one version has. If cells remain, both texts get a table twice as large.

A table is sized by its text's number of passages, as a power of two, and is large enough
to compare a text with a version of which half is new. A larger table folds to the size of
a smaller one, so any two published fingerprints can be compared (``compare``).

A passage is a paragraph (line), or in longer ones each sixteen words of it. Case and
the kind of white space do not count.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import blocks, mix, span_hashes, text_words
from tremor.session import ship_package

PASSAGE_WORDS = 16
#: Least cells of a fingerprint for each hash function, and cells for each passage.
CELLS, CELLS_PER_PASSAGE = 8, 0.7

_HASHES = 4
_FIELDS = 3  # count, digests, checks
_BLOCK_CHARS = 1 << 22  # texts compared at once, unless a single one is longer
_ROW_BITS = 12  # rows handled at once; digests have the other 52 bits


def passage_digests(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct passage digests of each text, ascending."""
    out: list[np.ndarray] = []
    for a, b in blocks(texts):
        for at in range(a, b, 1 << _ROW_BITS):
            out += _block_digests(texts[at:min(b, at + (1 << _ROW_BITS))])
    return out


def _block_digests(texts: list[bytes]) -> list[np.ndarray]:
    begin, end, sums, starts = text_words(texts)
    if not len(begin):
        return [np.zeros(0, dtype=np.uint64)] * len(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    line = np.cumsum(data == 10)[begin]
    first = np.ones(len(begin), dtype=bool)
    first[1:] = (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])
    index = np.arange(len(begin))
    place = (index - np.maximum.accumulate(np.where(first, index, 0))) % PASSAGE_WORDS
    heads = np.flatnonzero(place == 0)
    words = mix(span_hashes(begin, end, sums) + place.astype(np.uint64))
    digests = mix(np.add.reduceat(words, heads)) >> np.uint64(_ROW_BITS)
    keys = np.unique(rows[heads].astype(np.uint64) << np.uint64(64 - _ROW_BITS) | digests)
    cuts = np.searchsorted(keys, np.arange(1, len(texts), dtype=np.uint64) << np.uint64(64 - _ROW_BITS))
    return np.split(keys & np.uint64((1 << 64 - _ROW_BITS) - 1), cuts)


def table_cells(passages: int) -> int:
    """Cells for each hash function in the fingerprint of a text with so many passages."""
    return max(CELLS, 1 << max(0, int(np.ceil(passages * CELLS_PER_PASSAGE)) - 1).bit_length())


def _places(digests: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each digest, for each hash function; every function has its own part of the table."""
    return [(mix(digests + np.uint64(k + 1)) % np.uint64(cells)).astype(np.int64) + k * cells for k in range(_HASHES)]


def _check(digests: np.ndarray) -> np.ndarray:
    return mix(digests ^ np.uint64(0x5851F42D4C957F2D))


def sketch(sets: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """One table per set of digests: an array (set, field, cell) of 64-bit sums."""
    table = np.zeros((len(sets), _FIELDS, _HASHES * cells), dtype=np.uint64)
    if sets:
        digests = np.concatenate(sets)
        base = np.repeat(np.arange(len(sets)) * table[0].size, [len(s) for s in sets])
        _change(table.ravel(), base, digests, np.ones(len(digests), dtype=np.uint64), cells)
    return table


def _change(flat: np.ndarray, base: np.ndarray, digests: np.ndarray, sign: np.ndarray, cells: int) -> np.ndarray:
    """Add the digests, times their sign, to their cells; returns the positions of the cells' counts."""
    width, checks, touched = _HASHES * cells, _check(digests), []
    for place in _places(digests, cells):
        at = base + place
        np.add.at(flat, at, sign)
        np.add.at(flat, at + width, sign * digests)
        np.add.at(flat, at + 2 * width, sign * checks)
        touched.append(at)
    return np.concatenate(touched)


def peel(difference: np.ndarray, check_bits: np.uint64 = np.uint64(2 ** 64 - 1)) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover the digests in subtracted tables.

    Returns for each digest its table, value and sign (1: only in the first version,
    -1: only in the second), and for each table whether everything was recovered. Only the
    bits in ``check_bits`` of the check values are compared.
    """
    tables, _, width = difference.shape
    flat, cells = difference.copy().ravel(), width // _HASHES
    one, minus = np.uint64(1), np.uint64(2 ** 64 - 1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = (np.arange(tables)[:, None] * (_FIELDS * width) + np.arange(width)).ravel()
    while len(at):
        count = flat[at]
        at = at[(count == one) | (count == minus)]
        sign = flat[at]
        digests = flat[at + width] * sign
        pure = _check(digests) & check_bits == flat[at + 2 * width] * sign & check_bits
        owner, digests, sign = at[pure] // (_FIELDS * width), digests[pure], sign[pure]
        _, once = np.unique(owner.astype(np.uint64) << np.uint64(64 - _ROW_BITS) | digests, return_index=True)
        owner, digests, sign = owner[once], digests[once], sign[once]
        if not len(owner):
            break
        found.append((owner, digests, sign))
        at = np.unique(_change(flat, owner * (_FIELDS * width), digests, np.uint64(0) - sign, cells))
    flat = flat.reshape(tables, _FIELDS, width)
    flat[:, 2] &= check_bits
    done = ~flat.any(axis=(1, 2))
    owner, digests, sign = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2)
    return owner, digests, np.where(sign == one, 1, -1), done


def likeness(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Shared passages over all passages of each pair, found by subtracting and peeling tables; two empty texts: 1."""
    out = np.ones(len(first))
    sizes = np.array([min(table_cells(len(a)), table_cells(len(b))) for a, b in zip(first, second)], dtype=np.int64)
    waiting = {int(cells): np.flatnonzero(sizes == cells) for cells in np.unique(sizes)}
    while waiting:
        cells = min(waiting)
        same_size, again = waiting.pop(cells), []
        for start in range(0, len(same_size), 256):
            left = same_size[start:start + 256]
            a, b = [first[i] for i in left], [second[i] for i in left]
            owner, _, sign, done = peel(sketch(a, cells) - sketch(b, cells))
            gone = np.bincount(owner[sign == 1], minlength=len(left))
            new = np.bincount(owner[sign == -1], minlength=len(left))
            size = np.array([len(x) for x in a])
            out[left] = np.where(done & (size + new > 0), (size - gone) / np.maximum(size + new, 1), 1.0)
            again.append(left[~done])
        retried = np.concatenate(again)
        if len(retried):
            waiting[2 * cells] = np.concatenate((waiting.get(2 * cells, retried[:0]), retried))
    return out


def written(table: np.ndarray) -> str:
    """A fingerprint as text: 16 bits of each cell's count, 64 of its digests and 32 of its checks."""
    count, digests, checks = table
    return base64.b64encode(count.astype("<u2").tobytes() + digests.astype("<u8").tobytes()
                            + checks.astype("<u4").tobytes()).decode()


def fingerprints_of(sets: list[np.ndarray]) -> list[str]:
    """The fingerprint of each set of digests, with a table of its own size."""
    cells = np.array([table_cells(len(s)) for s in sets], dtype=np.int64)
    out = [""] * len(sets)
    for size in np.unique(cells):
        same_size = np.flatnonzero(cells == size)
        for i, table in zip(same_size, sketch([sets[i] for i in same_size], int(size))):
            out[i] = written(table)
    return out


def _read(fingerprint: str) -> np.ndarray:
    """The table that :func:`written` wrote, with counts and checks cut to 16 and 32 bits."""
    data = base64.b64decode(fingerprint)
    n = len(data) // 14
    fields = np.frombuffer(data, "<u2", n), np.frombuffer(data, "<u8", n, 2 * n), np.frombuffer(data, "<u4", n, 10 * n)
    return np.array([f.astype(np.uint64) for f in fields])


def compare(first: str, second: str) -> float | None:
    """Likeness of two texts from their fingerprints alone: shared passages over all passages.

    None if they differ in more passages than the smaller fingerprint can tell apart, as
    unrelated texts do, and in rare cases (under 1 in 100) among closer ones, when two
    passages fall on the same cells. Two empty texts: 1.
    """
    a, b = _read(first), _read(second)
    cells = min(a.shape[1], b.shape[1]) // _HASHES
    a, b = (t.reshape(_FIELDS, _HASHES, -1, cells).sum(axis=2).reshape(_FIELDS, -1) for t in (a, b))
    size = int(a[0].sum()) // _HASHES
    difference = a - b
    # Wrapped differences of the shortened fields, widened again.
    difference[0] = difference[0].astype(np.uint16).astype(np.int16).astype(np.int64).view(np.uint64)
    _, _, sign, done = peel(difference[None], np.uint64(0xFFFFFFFF))
    if not done[0]:
        return None
    gone, new = int((sign == 1).sum()), int((sign == -1).sum())
    return (size - gone) / (size + new) if size + new else 1.0


def _with_next(docs: DataFrame) -> DataFrame:
    """``docs`` in descending ranges of doc_id, each closed by a copy of the first row of the range below.

    Texts are shuffled once. The lowest range is closed by the very first document.
    Columns: ``part``, ``closing``, ``doc_id``, ``text``; sorted within partitions.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def highest_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b.column(0).to_numpy().max() for b in batches if b.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([max(found)])], ["high"])

    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"))
    ranges = ids.repartitionByRange(n_parts, "doc_id").mapInArrow(highest_id, "high long").collect()  # one row per partition
    highest = np.array(sorted({r["high"] for r in ranges}), dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).fill_null(-(1 << 63)).to_numpy()
                part = np.searchsorted(highest, ids)
                copied = np.flatnonzero(highest[part] == ids)
                rows = np.concatenate((np.arange(len(ids)), copied))
                parts = np.concatenate((part, (part[copied] + 1) % len(highest)))
                batch = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), pa.array(np.arange(len(rows)) >= len(ids)), *batch.columns],
                    ["part", "closing", "doc_id", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.mapInArrow(place, "part int, closing boolean, doc_id long, text string")
    return placed.repartition(n_parts, "part").sortWithinPartitions("part", "closing", F.col("doc_id").desc_nulls_last())


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited version replaces the last half of a text (rounded down, in code points)
    by as many from the start of the next document in descending doc_id; the first
    follows the last. A null text counts as empty; rows with one doc_id follow each other.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    ship_package(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*[c.to_pylist() for c in batch.columns[1:]])
            for start, end in blocks([row[2] or "" for row in held[:-1]], _BLOCK_CHARS):
                for at in range(start, end, 512):
                    out = _compare_rows(held[at:min(at + 512, end) + 1])
                    if out.num_rows:
                        yield out
            held = held[-1:]

    return _with_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compare_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Compare each row but the last with the one after it; closing copies are not compared themselves."""
    texts = [text or "" for _, _, text in rows]
    own = [i for i, row in enumerate(rows[:-1]) if not row[0]]
    edited = [(texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2]).encode() for i in own]
    sets, new = passage_digests([t.encode() for t in texts]), passage_digests(edited)
    mine = [sets[i] for i in own]
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[i][1] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
         pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
         pa.array(fingerprints_of(mine), pa.string()), pa.array(fingerprints_of(new), pa.string()),
         pa.array(likeness(mine, new), pa.float64()), pa.array(likeness(mine, [sets[i + 1] for i in own]), pa.float64())],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
