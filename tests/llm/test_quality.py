"""Quality scores of made-up texts, learned without examples of bad ones."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.conftest import SCHEMA, table
from tremor.llm import quality


def _text(rng, good):
    words = ["".join(rng.choices("aeioubdklmnrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(8, 60))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_bad_texts_found_from_good_ones(spark):
    rng = random.Random(2)
    good = [i % 4 != 0 for i in range(800)]
    texts = [_text(rng, g) for g in good] + [None, "", "\n", "é" * 5000]
    docs = table(spark, texts)
    trusted = spark.createDataFrame([(i,) for i in range(300) if good[i]] + [(None,), (1,)], "doc_id long")
    model = quality.fit(docs.where("doc_id < 500 or doc_id >= 800"), trusted)
    got = {r["doc_id"]: r["score"] for r in quality.score_documents(docs, model).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) == good[i] for i in range(500, 800)) >= 294


def test_prior_from_scores():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(2, 1, 60_000), rng.normal(-2, 1, 40_000)
    edges = np.linspace(8, -8, 400)
    everything, trusted = ([np.count_nonzero((x <= a) & (x > b)) for a, b in zip(edges, edges[1:])]
                           for x in (np.concatenate((good[:30_000], bad[:20_000])), good[30_000:]))
    assert abs(quality.estimate_prior(np.array(everything), np.array(trusted)) - 0.6) < 0.03


def test_nothing_trusted_and_no_rows(spark):
    docs = table(spark, ["a b", None])
    assert quality.fit(docs, docs.select("doc_id").limit(0)) is None
    assert [r["score"] for r in quality.score_documents(docs, None).collect()] == [0.5, 0.5]
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.fit(empty, docs.select("doc_id")) is None
    assert quality.score_documents(empty, None).count() == 0
