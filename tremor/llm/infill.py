"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

The cuts fall between units: a word with the white space before it, or the white space
that ends a text. Each text is divided into fixed blocks, and a Fenwick tree over them
holds how many units end and how many code points begin in each. Descending the tree by
powers of two finds the block of a cut; only that block is then read to place the cut.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremor.llm.common import IS_SPACE, map_batches, text_values

BLOCK = 4096
#: Marks before the prefix, the suffix and the middle. A text that holds one stays plain.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Percentage of texts that are rearranged, and of those, the percentage that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80


class BlockTree:
    """Fenwick tree over the blocks of a text (UTF-8), for units and code points."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self._text, self._block = text, block
        blocks = -(-len(text) // block)
        before = np.zeros((blocks + 1, 2), dtype=np.int64)
        for i in range(blocks):
            before[i + 1] = [np.count_nonzero(marks) for marks in self._marks(i)]
        before = before.cumsum(axis=0)
        node = np.arange(blocks + 1)
        #: Entry ``i`` covers the ``i & -i`` blocks that end with block ``i``, counted from 1.
        self._tree = (before - before[node - (node & -node)]).tolist()
        self.units = int(before[-1, 0])

    def _marks(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of block ``i``: whether a unit ends with it, and whether a code point begins with it."""
        start = i * self._block
        size = min(self._block, len(self._text) - start)
        data = np.frombuffer(self._text, dtype=np.uint8, offset=start, count=min(size + 1, len(self._text) - start))
        space = IS_SPACE[data]
        ends = np.ones(size, dtype=bool)  # the last byte of a text always ends a unit
        ends[:len(data) - 1] = ~space[:-1] & space[1:]
        return ends, data[:size] & 0xC0 != 0x80

    def cut(self, units: int) -> tuple[int, int]:
        """Length in bytes and in code points of the first ``units`` units."""
        if units == 0:
            return 0, 0
        block, left, chars = 0, units, 0
        step = 1 << len(self._tree).bit_length()
        while step:
            after = block + step
            if after < len(self._tree) and self._tree[after][0] < left:
                block, left, chars = after, left - self._tree[after][0], chars + self._tree[after][1]
            step >>= 1
        ends, begins = self._marks(block)
        size = int(np.flatnonzero(ends)[left - 1]) + 1
        return block * self._block + size, chars + int(np.count_nonzero(begins[:size]))


class Infill(NamedTuple):
    """A training text with its form (plain, psm or spm) and the lengths, in code points, of its first parts."""
    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def rearrange(text: bytes, key: str, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> Infill:
    """``text`` with its middle moved to the end, or as it is; ``key`` decides on form and cuts."""
    tree = BlockTree(text)
    digest = hashlib.sha256(key.encode()).digest()
    one, two, chance, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    if not text or chance % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Infill(tree.units, "plain", None, None, text)
    first, second = sorted((one % (tree.units + 1), two % (tree.units + 1)))
    (a, a_chars), (b, b_chars) = tree.cut(first), tree.cut(second)
    parts = [PREFIX, text[:a], SUFFIX, text[b:]]
    form = "spm" if order % 100 < suffix_first else "psm"
    if form == "spm":
        parts = parts[2:] + parts[:2]
    return Infill(tree.units, form, a_chars, b_chars - a_chars, b"".join((*parts, MIDDLE, text[a:b])))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``seed`` and doc_id decide on each text, so reruns agree and rows that repeat an id are
    cut alike if their texts are equal. A null text counts as empty and stays plain; a null
    doc_id counts as an empty one. Other columns are ignored.
    """
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [f"{seed}:{'' if i is None else i}" for i in batch.column(0).to_pylist()]
        found = [rearrange(text, key, rearranged, suffix_first)
                 for text, key in zip(text_values(batch.column(1)), keys)]
        units, forms, prefixes, middles, outputs = zip(*found)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(units, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())], schema.names)

    schema = StructType([docs.schema["doc_id"]])
    for name, kind in (("units", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"),
                       ("output", "string")):
        schema = schema.add(name, kind)
    return map_batches(docs.select("doc_id", "text"), convert, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
