"""Toxicity by a classifier chain of linear models.

Categories are predicted one after another: each model sees the words of the text and
the probabilities of the categories before it. So that later models learn how reliable
those probabilities are, they are trained with out-of-fold predictions.

Words and their first four to six letters are hashed to features, present or absent,
so a text's length does not matter. Training uses a bounded sample of labelled texts
and keeps the features that separate a category best; prediction reads whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tremor.llm.common import blocks, map_batches, prefix_hashes, stored, text_values

FEATURE_BITS = 31
PREFIXES = (4, 5, 6)
#: Labelled texts used for training, for each value of the last category.
TEXTS_PER_CLASS = 5000
FEATURES_PER_CATEGORY = 3000
#: Rarer features are never used.
LEAST_TEXTS = 4
FOLDS = 5
THRESHOLD = 0.5
#: Column that scored documents get.
PROBABILITIES = "_category_probabilities"


class Link(NamedTuple):
    """One model of the chain: its features in order, their weights, those of the earlier categories, and the bias."""
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts' words, repeats included, and the text that each belongs to."""
    hashes, rows = [], []
    for whole, row in prefix_hashes(texts, PREFIXES):
        hashes.append((whole >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
        rows.append(row)
    return np.concatenate(hashes), np.concatenate(rows)


def _present(features: np.ndarray, rows: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``known`` (ascending) of the features present, once for each row."""
    at = np.searchsorted(known, features)
    at[at == len(known)] = 0
    hit = known[at] == features if len(known) else np.zeros(len(features), dtype=bool)
    pairs = np.unique(rows[hit].astype(np.int64) << 32 | at[hit])
    return pairs & 0xFFFFFFFF, pairs >> 32


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _probability(link: Link, features: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    at, row = _present(features, rows, link.features)
    total = np.bincount(row, weights=link.weights[at], minlength=len(earlier)) + _logit(earlier) @ link.earlier + link.bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def separating_features(stats: pd.DataFrame, category: str, texts: int, marked: int) -> np.ndarray:
    """The features, ascending, that separate a category best.

    ``stats`` has a ``feature``, the number ``n`` of texts with it and how many of
    them are of the category; ``marked`` of all ``texts`` are.
    """
    with_1 = stats[category].to_numpy(float)
    with_0 = stats["n"].to_numpy(float) - with_1
    odds = np.log((with_1 + 0.5) / (marked + 1)) - np.log((with_0 + 0.5) / (texts - marked + 1))
    strength = np.abs(odds) / np.sqrt(1 / (with_1 + 0.5) + 1 / (with_0 + 0.5))
    best = np.lexsort((stats["feature"], -strength))[:FEATURES_PER_CATEGORY]
    return np.sort(stats["feature"].to_numpy(np.int32)[best[strength[best] > 2.7]])


def _fit_link(known: np.ndarray, features: np.ndarray, rows: np.ndarray, earlier: np.ndarray, y: np.ndarray,
              weight: np.ndarray, steps: int = 300) -> Link:
    """Weighted, ridge-penalised logistic regression of ``y`` on the ``known`` features."""
    at, row = _present(features, rows, known)
    dense, n = _logit(earlier), weight.sum()
    w, v, b = np.zeros(len(known)), np.zeros(earlier.shape[1]), 0.0
    first, second = np.zeros(len(w) + len(v) + 1), np.zeros(len(w) + len(v) + 1)
    for step in range(1, steps + 1):
        total = np.bincount(row, weights=w[at], minlength=len(y)) + dense @ v + b
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y) * weight / n
        slope = np.concatenate((np.bincount(at, weights=error[row], minlength=len(w)) + 1e-4 * w,
                                error @ dense + 1e-4 * v, [error.sum()]))
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        move = 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, v, b = w - move[:len(w)], v - move[len(w):-1], b - move[-1]
    return Link(known, w, v, float(b))


def fit_chain(known: Sequence[np.ndarray], features: np.ndarray, rows: np.ndarray, labels: np.ndarray,
              weight: np.ndarray) -> list[Link]:
    """The chain for the columns of ``labels`` (0 or 1), in their order, each with its ``known`` features.

    ``features`` holds those of all texts, ``rows`` the text of each, ``weight`` each text's weight.
    """
    fold = np.arange(len(labels)) % FOLDS
    earlier, chain = np.zeros((len(labels), 0)), []
    for k in range(labels.shape[1]):
        y = labels[:, k].astype(float)
        chain.append(_fit_link(known[k], features, rows, earlier, y, weight))
        if k + 1 == labels.shape[1]:
            break
        unseen = np.zeros(len(y))
        for f in range(FOLDS):
            out = fold == f
            link = _fit_link(known[k], features, rows, earlier, y, np.where(out, 0, weight))
            unseen[out] = _probability(link, features, rows, earlier)[out]
        earlier = np.column_stack((earlier, unseen))
    return chain


def predict_chain(chain: Sequence[Link], texts: list[bytes]) -> np.ndarray:
    """Probability of every category (columns) for every text (rows)."""
    out = np.zeros((len(texts), len(chain)))
    for a, b in blocks(texts):
        features, rows = text_features(texts[a:b])
        for k, link in enumerate(chain):
            out[a:b, k] = _probability(link, features, rows, out[a:b, :k])
    return out


def fit(docs: DataFrame, labels: DataFrame, categories: dict[str, str],
        texts_per_class: int = TEXTS_PER_CLASS) -> list[Link]:
    """Train a chain for ``categories``: name to SQL condition over ``labels``, in chain order.

    The sample holds about ``texts_per_class`` texts with and without the last
    category, chosen by a hash of doc_id. Rows where a condition is null are passed
    over; a document labelled twice takes the largest value. An empty list means
    that nothing was labelled.
    """
    last = list(categories)[-1]
    marks = labels.select("doc_id", *[F.expr(sql).cast("int").alias(name) for name, sql in categories.items()])
    marks = marks.dropna().groupBy("doc_id").agg(*[F.max(name).alias(name) for name in categories])
    counts = {r[last]: r["count"] for r in marks.groupBy(last).count().collect()}
    if not counts:
        return []
    share = {v: min(1.0, texts_per_class / n) for v, n in counts.items()}
    limit = F.when(F.col(last) == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit * 1_000_000)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most the sample's bound

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in text_values(batch.column(1)):
            found.append(np.unique(text_features([text])[0]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), *batch.columns[2:]],
                                          ["doc_id", "features", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    marks_schema = ", ".join(f"{name} int" for name in categories)
    read_texts = stored(map_batches(sample, read, f"doc_id {kind}, features array<int>, {marks_schema}"), "labelled-features")
    sums = read_texts.agg(F.count("*"), *[F.sum(name) for name in categories]).first()
    if not sums[0]:
        return []
    stats = read_texts.select(F.explode("features").alias("feature"), *categories).groupBy("feature").agg(
        F.count("*").alias("n"), *[F.sum(name).alias(name) for name in categories]).where(F.col("n") >= LEAST_TEXTS).toArrow().to_pandas()
    known = [separating_features(stats, name, sums[0], sums[k + 1]) for k, name in enumerate(categories)]
    useful = np.unique(np.concatenate(known))

    def keep_useful(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.intersect1d(x, useful).astype(np.int32) for x in batch.column(1).to_pylist()]
        return batch.set_column(1, "features", pa.array(found, pa.list_(pa.int32())))

    got = map_batches(read_texts, keep_useful, read_texts.schema).toArrow().to_pandas().sort_values("doc_id")
    y = got[list(categories)].to_numpy()
    weight = np.where(y[:, -1] == 1, 1 / share.get(1, 1.0), 1 / share.get(0, 1.0))
    rows = np.repeat(np.arange(len(got)), got["features"].map(len))
    return fit_chain(known, np.concatenate(got["features"].to_list()).astype(np.int32), rows, y, weight)


def score_documents(docs: DataFrame, chain: list[Link], categories: Sequence[str]) -> DataFrame:
    """``docs`` (all columns) with a column ``PROBABILITIES`` holding a probability for each category.

    A null or empty text has the probabilities of a text without known words; without
    a chain all are zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        p = np.zeros((batch.num_rows, len(categories)))
        if shared.value:
            p = predict_chain(shared.value, text_values(batch.column(batch.schema.get_field_index("text"))))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(p.tolist(), pa.list_(pa.float64()))],
                                          [*batch.schema.names, PROBABILITIES])

    return map_batches(docs, score, StructType([*docs.schema.fields]).add(PROBABILITIES, ArrayType(DoubleType())))


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: dict[str, str], threshold: float = THRESHOLD,
               training: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose last category has a probability under ``threshold``.

    The chain is trained on the labelled texts of ``training``, by default ``docs``. Each row is
    judged by its own text, so repeated rows stay or go together.
    """
    chain = fit(docs if training is None else training, labels, categories)
    return score_documents(docs, chain, list(categories)).where(F.element_at(PROBABILITIES, -1) < threshold).drop(PROBABILITIES)
