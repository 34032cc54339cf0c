"""Language identification with a small convolutional network over bytes.

The network reads windows of a fixed number of bytes: filters two, three and four
bytes wide, a maximum over the window for each filter, and a softmax over the
languages. It is trained in numpy on a bounded sample of labelled texts and applied
to windows that tile every text whole; a text's language is that of the mean of its
windows' logits, weighted by their length.

A filter over one-hot bytes is a sum of table look-ups. For prediction, the tables of
neighbouring bytes are merged, so that a filter needs one or two look-ups per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import map_batches, text_values

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts used for training, for each language, and windows taken of each.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 3
EPOCHS = 8
NO_LANGUAGE = "und"

_SPACE = 32


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # by width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray


def _windows(text: bytes) -> np.ndarray:
    """Windows that tile ``text``; the last is filled with spaces."""
    n = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(n * WINDOW), dtype=np.uint8).reshape(n, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit the network to labelled windows by Adam on mini-batches; ``labels`` index ``languages``."""
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    values += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
               np.zeros(len(languages), dtype=np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    columns, step = np.arange(FILTERS), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            x, y, pooled, where = windows[chosen].astype(np.int64), labels[chosen], [], []
            for w, table in zip(WIDTHS, values):
                span = WINDOW - w + 1
                reply = sum(table[j].take(x[:, j:j + span], axis=0) for j in range(w))
                where.append(reply.argmax(axis=1))
                pooled.append(np.take_along_axis(reply, where[-1][:, None], axis=1)[:, 0])
            features = np.concatenate(pooled, axis=1)
            logits = features @ values[-2] + values[-1]
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            p /= len(y)
            back = p @ values[-2].T
            slopes = [np.zeros_like(v) for v in values[:-2]] + [features.T @ p, p.sum(axis=0)]
            for k, w in enumerate(WIDTHS):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(w):  # only the bytes under the maximum get a gradient
                    np.add.at(slopes[k][j], (np.take_along_axis(x, where[k] + j, axis=1), columns[None]), part)
            step += 1
            for v, g, m, s in zip(values, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, values[:-2], values[-2], values[-1])


class Scorer:
    """The network with its filters merged into tables over one and two bytes."""

    def __init__(self, network: Network):
        self.network = network
        self._terms = []
        for w, table in zip(WIDTHS, network.filters):
            terms = []
            for j in range(0, w - 1, 2):
                pair = (table[j][:, None] + table[j + 1][None]).reshape(65536, FILTERS)
                terms.append((j, True, np.ascontiguousarray(pair)))
            if w % 2:
                terms.append((w - 1, False, table[w - 1]))
            self._terms.append((WINDOW - w + 1, terms))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.network.languages)), dtype=np.float32)
        for at in range(0, len(windows), 32):
            x = windows[at:at + 32].astype(np.intp)
            pairs, pooled = x[:, :-1] * 256 + x[:, 1:], []
            for span, terms in self._terms:
                reply = None
                for j, is_pair, table in terms:
                    part = table.take((pairs if is_pair else x)[:, j:j + span], axis=0)
                    reply = part if reply is None else np.add(reply, part, out=reply)
                while reply.shape[1] > 1:  # maximum by halves, each one long vector operation
                    half = (reply.shape[1] + 1) // 2
                    reply = np.maximum(reply[:, :half], reply[:, -half:])
                pooled.append(reply[:, 0])
            out[at:at + 32] = np.concatenate(pooled, axis=1) @ self.network.weights + self.network.bias
        return out

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, and its probability."""
        windows = [_windows(t) for t in texts]
        counts = np.array([len(w) for w in windows])
        starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        sizes = np.full(counts.sum(), float(WINDOW))
        sizes[starts + counts - 1] = [max(1, len(t) - (n - 1) * WINDOW) for t, n in zip(texts, counts)]
        logits = self.logits(np.concatenate(windows)) * sizes[:, None]
        mean = np.add.reduceat(logits, starts) / np.add.reduceat(sizes, starts)[:, None]
        p = np.exp(mean - mean.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return p.argmax(axis=1), p.max(axis=1)


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Network | None:
    """Train on ``labelled`` (``doc_id``, ``text``, ``lang``), a sample of about ``texts_per_language`` texts each.

    The sample is chosen by a hash of doc_id. Rows without text or language are
    passed over; with none left there is no network.
    """
    rows = labelled.where("text is not null and lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, windows = [], []
        for lang, text in zip(batch.column(1).to_pylist(), text_values(batch.column(0))):
            own = _windows(text)
            for i in np.unique(np.linspace(0, len(own) - 1, WINDOWS_PER_TEXT).astype(int)):
                langs.append(lang)
                windows.append(own[i].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(langs), pa.array(windows, pa.binary())], ["lang", "bytes"])

    got = map_batches(sample.select("text", "lang"), cut, "lang string, bytes binary").toArrow().to_pandas()
    got = got.sort_values(["lang", "bytes"])  # the same training order on every run
    windows = np.frombuffer(b"".join(map(bytes, got["bytes"])), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, got["lang"]), languages)


def identify_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    A text that is null or has no letter, and every text when there is no network,
    gets ``und`` with score 0. Repeated rows are predicted each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    scorers: list[Scorer] = []

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, has_letter = text_values(batch.column(1)), batch.column(2).to_pylist()
        langs, scores = np.full(len(texts), NO_LANGUAGE, dtype=object), np.zeros(len(texts))
        busy = [i for i, x in enumerate(has_letter) if x] if shared.value else []
        if busy and not scorers:
            scorers.append(Scorer(shared.value))
        for at in range(0, len(busy), 64):
            some = busy[at:at + 64]
            best, p = scorers[0].predict([texts[i] for i in some])
            langs[some], scores[some] = np.array(shared.value.languages, dtype=object)[best], p
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                                          ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return map_batches(rows, predict, f"doc_id {kind}, lang_pred string, score double")
