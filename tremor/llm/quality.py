"""Text quality learned from trusted good texts and unlabelled ones, without any bad examples.

A linear model over the writing style of a text (which kinds of characters follow each
other, repeated words, lengths) minimises the non-negative risk of positive-unlabelled
learning (Kiryo et al., 2017): unlabelled texts count as bad, the share of good ones among
them, known from the class prior, is taken off again, and what is left never counts as
less than nothing. The prior is the smallest ratio, over all thresholds, between the
shares of unlabelled and of trusted texts scored above it (Garg et al., 2021).

Every step of the training reads all texts' styles in Spark and sums up one gradient; only
such sums reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from tremor.llm.common import map_batches, stored, text_values

#: Kinds of bytes: small letters, capitals, digits, blanks, line ends, other scripts, sentence marks, symbols.
_KINDS = np.full(256, 7, dtype=np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 13, 32), (10,),
                                range(128, 256), b".,;:'\"?-()")):
    _KINDS[list(_bytes)] = _kind
STYLES = 8 * 8 + 4

RIDGE = 1e-3
#: Reading all texts once more must lower the risk by this much.
LEAST_GAIN = 1e-3
MOST_STEPS = 20
_BINS = 1000
#: Chance that the prior's bound is wrong by more than its margin.
_DOUBT = 0.1


class Model(NamedTuple):
    """A linear model over styles scaled to mean 0 and deviation 1; the last weight is the bias."""
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray


def text_styles(texts: list[bytes]) -> np.ndarray:
    """One row of ``STYLES`` numbers for each text; whole texts are read."""
    found = np.zeros((len(texts), STYLES))
    for row, text in zip(found, texts):
        kinds = _KINDS[np.frombuffer(text + b"\n", dtype=np.uint8)]
        row[:64] = np.log1p(50 * np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / max(len(text), 1))
        words = text.lower().split()
        n = max(len(words), 1)
        row[64] = 4 * sum(map(bytes.__eq__, words, words[1:])) / n
        row[65] = 4 * sum(map(bytes.__eq__, words, words[2:])) / n
        row[66:] = np.log1p(len(words)) / 4, np.log1p(len(text) / n) / 2
    return found


def _inputs(styles: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    return np.column_stack(((styles - mean) / deviation, np.ones(len(styles))))


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sums(styles: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``terms`` of (styles, trusted), an array of sums over the rows given, summed over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = terms(batch.column(0).flatten().to_numpy().astype(float).reshape(batch.num_rows, STYLES),
                              batch.column(1).to_numpy(zero_copy_only=False))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    totals = styles.select("style", "trusted").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(totals.collect())])  # as long as one array of terms


def _step(styles: DataFrame, model: Model, prior: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The risk at ``model``, its gradient and its matrix of second derivatives."""
    size = STYLES + 1

    def terms(rows: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        x = _inputs(rows, model.mean, model.deviation)
        sums = []
        for part in (x, x[trusted]):
            total = part @ model.weights
            p = _probability(total)
            sums += [[len(part), np.logaddexp(0, total).sum(), np.logaddexp(0, -total).sum()], p @ part, part.sum(axis=0),
                     ((part * (p * (1 - p))[:, None]).T @ part).ravel()]
        return np.concatenate(sums)

    everything, trusted = np.split(_sums(styles, terms), 2)
    everything, trusted = everything / everything[0], trusted / trusted[0]

    def parts(sums: np.ndarray) -> tuple:
        return sums[1], sums[2], sums[3:3 + size], sums[3 + size:3 + 2 * size], sums[3 + 2 * size:].reshape(size, size)

    as_bad, _, slope, _, bend = parts(everything)
    good_as_bad, good, good_slope, good_mean, good_bend = parts(trusted)
    risk, gradient, second = prior * good, prior * (good_slope - good_mean), prior * good_bend
    bad = as_bad - prior * good_as_bad
    if bad > 0:  # below zero the texts called bad are fewer than there can be: only the trusted ones count then
        risk, gradient, second = risk + bad, gradient + slope - prior * good_slope, bend
    w = model.weights
    return risk + RIDGE / 2 * w @ w, gradient + RIDGE * w, second + RIDGE * np.eye(size)


def _minimise(styles: DataFrame, start: Model, prior: float) -> Model:
    """Newton steps, shortened where they would raise the risk."""
    model, length = start, 1.0
    risk, gradient, second = _step(styles, model, prior)
    move = np.linalg.solve(second, gradient)
    for _ in range(MOST_STEPS):
        tried = model._replace(weights=model.weights - length * move)
        new_risk, gradient, second = _step(styles, tried, prior)
        if new_risk < risk:
            gain, model, risk = risk - new_risk, tried, new_risk
            if gain < LEAST_GAIN:
                break
            move, length = np.linalg.solve(second, gradient), min(1.0, 2 * length)
        else:
            length /= 4
            if length < 1e-2:
                break
    return model


def _score_bins(styles: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all and of trusted texts in equal ranges of the score, highest first."""
    def terms(rows: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        p = _probability(_inputs(rows, model.mean, model.deviation) @ model.weights)
        at = ((1 - p) * _BINS).astype(np.int64)
        return np.concatenate([np.bincount(x, minlength=_BINS + 1) for x in (at, at[trusted])]).astype(float)

    return tuple(np.split(_sums(styles, terms), 2))


def estimate_prior(everything: np.ndarray, trusted: np.ndarray) -> float:
    """Share of good texts, from the numbers of all and of trusted texts by falling score."""
    above, good_above = everything.cumsum() / everything.sum(), trusted.cumsum() / trusted.sum()
    margin = sum(np.sqrt(np.log(4 / _DOUBT) / 2 / x.sum()) for x in (everything, trusted))
    ratio = (above + margin) / np.maximum(good_above, 1e-9)
    best = int(ratio.argmin())
    return float(min(above[best] / good_above[best], 1.0))


def fit(docs: DataFrame, trusted: DataFrame, prior: float | None = None) -> Model | None:
    """Train on the texts of ``docs``; those whose doc_id is in ``trusted`` are known to be good.

    All rows count as unlabelled, repeated ones as often as they occur. Null and empty texts
    are texts like others. Without ``prior``, the share of good texts is estimated from models
    that each learn on one half of the texts and score the other. None without any trusted text.
    """
    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = text_styles(text_values(batch.column(1))).astype(np.float32)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float32()))], ["doc_id", "style"])

    known = trusted.select(F.col("doc_id").alias("_known")).where("_known is not null").distinct()
    read_texts = map_batches(docs.select("doc_id", "text"), read, StructType([docs.schema["doc_id"]]).add("style", ArrayType(FloatType())))
    styles = stored(read_texts.join(known, F.col("doc_id") == F.col("_known"), "left").select(
        "style", F.col("_known").isNotNull().alias("trusted"), (F.xxhash64("doc_id") % 2 == 0).alias("half")), "text-styles")

    def moments(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.concatenate(([len(rows), good.sum()], rows.sum(axis=0), np.square(rows).sum(axis=0)))

    sums = _sums(styles, moments)
    if not len(sums) or not sums[1]:
        return None
    mean, square = np.split(sums[2:] / sums[0], 2)
    start = Model(mean, np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3, np.zeros(STYLES + 1))
    if prior is None:
        found = []
        for half in (F.col("half"), ~F.col("half")):
            if styles.where(half & F.col("trusted")).isEmpty() or styles.where(~half & F.col("trusted")).isEmpty():
                continue
            learned = _minimise(styles.where(half), start, 0.5)
            found.append(estimate_prior(*_score_bins(styles.where(~half), learned)))
        prior = float(np.mean(found)) if found else 0.5
    return _minimise(styles, start, prior)


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, for every row of ``docs``.

    A null text counts as empty. Without a model every score is 0.5.
    """
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        p = np.full(batch.num_rows, 0.5)
        if model is not None:
            p = _probability(_inputs(text_styles(text_values(batch.column(1))), model.mean, model.deviation) @ model.weights)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, StructType([docs.schema["doc_id"]]).add("score", "double"))
