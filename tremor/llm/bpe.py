"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: a text is halved until its pieces are short, pieces are
encoded alone, and neighbours are joined. A join re-encodes only a window around
the seam. The window grows until it starts and ends at a *safe cut*: a letter or
digit followed by a space or line break. No match of the split pattern runs over
such a place and none looks past it, so the tokens outside the window are those
of the whole text. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tremor.llm.common import PART_BYTES, map_batches

#: The split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Characters encoded in one piece; longer texts are halved.
LEAF_CHARS = 1 << 10

_SAFE_CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")


class TreeCodec:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
        self._leaf = max(1, leaf_chars)

    def _piece(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        if len(text) <= self._leaf:
            return self._piece(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        width = 64
        while True:
            tail, head = max(0, len(left) - width), min(len(right), width)
            start = next((m.start() for m in _SAFE_CUT.finditer(left, tail)), None)
            stop = next((m.start() for m in _SAFE_CUT.finditer(right, 0, head)), None)
            start = 0 if start is None and tail == 0 else start
            stop = len(right) if stop is None and head == len(right) else stop
            if start is not None and stop is not None:
                break
            width *= 2
        keep = len(left_ids) - self._tokens_in(left_ids[::-1], len(left[start:].encode()))
        skip = self._tokens_in(right_ids, len(right[:stop].encode()))
        return np.concatenate((left_ids[:keep], self._piece(left[start:] + right[:stop]), right_ids[skip:]))

    def _tokens_in(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many leading ``ids`` make up exactly ``n_bytes``."""
        return int(np.searchsorted(np.cumsum(self._sizes[ids[:n_bytes]]), n_bytes, side="left")) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_codecs: dict[tuple[str, int], TreeCodec] = {}


def _codec(broadcast, key: str, leaf_chars: int) -> TreeCodec:
    """The worker's codec, built once per process from the broadcast rank file."""
    if (key, leaf_chars) not in _codecs:
        _codecs[key, leaf_chars] = TreeCodec(broadcast.value, leaf_chars)
    return _codecs[key, leaf_chars]


def _share_ranks(df: DataFrame, rank_path: str):
    """Broadcast the rank file (under 1 MB, its size does not depend on the data)."""
    with open(rank_path, "rb") as f:
        content = f.read()
    return df.sparkSession.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, rank_path: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (array of int) for every row of ``docs``.

    A null text is encoded like an empty one: no ids. Repeated rows are encoded
    each; other columns are ignored.
    """
    ranks, key = _share_ranks(docs, rank_path or default_rank_path())

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(ranks, key, leaf_chars)
        ids = [codec.encode(text or "").astype(np.int32) for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
            ["doc_id", "n_tokens", "ids"])

    return map_batches(docs.select("doc_id", "text"), encode, f"{_id_field(docs)}, n_tokens long, ids array<int>", PART_BYTES)


def decode_documents(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from the ``ids`` of :func:`encode_documents`; null ids give an empty text."""
    ranks, key = _share_ranks(encoded, rank_path or default_rank_path())

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(ranks, key, LEAF_CHARS)
        texts = [codec.decode(np.array(x or [], dtype=np.uint32)).decode("utf-8", "replace")
                 for x in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), decode, f"{_id_field(encoded)}, text string", PART_BYTES)


def round_trip_digests(docs: DataFrame, rank_path: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encode and decode every text, keeping digests instead of the ids and bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (the decoded bytes).
    """
    ranks, key = _share_ranks(docs, rank_path or default_rank_path())

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(ranks, key, leaf_chars)
        counts, of_ids, of_bytes = [], [], []
        for text in batch.column(1).to_pylist():
            ids = codec.encode(text or "")
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", "text"), digest,
                       f"{_id_field(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string", PART_BYTES)


def _id_field(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
