"""Learned and statistical operators: held-out accuracy, brute force on small rows, and odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, table
from tremor.llm import language_id, mixing, near_dedup, pii, suffix_tree, toxicity
from pyspark.sql import functions as F


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["strø", "vel", "gh", "ent"]}
    rows = []
    for i in range(400):
        lang = "xx" if i % 2 else "yy"
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang))
    rows += [(900, None, "xx"), (901, "12 34 !?", "xx"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(docs.where("doc_id < 300"))
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, network).collect()}
    assert sum(got[i]["lang_pred"] == rows[i][2] for i in range(300, 400)) >= 98
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert language_id.fit(docs.where("lang is null")) is None


def test_toxic_texts_go(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        toxic = int(i % 4 == 0)
        if toxic:  # made-up insult with changing endings
            words[rng.randrange(40)] = "grobble" + rng.choice(["d", "r", "st"])
        rows.append(" ".join(words))
        if i < 300:
            labels.append((i, 1, toxic))
    docs = table(spark, rows + [None, ""])
    marks = spark.createDataFrame(labels + [(1, None, 1)], "doc_id long, quality int, toxic int")
    kept = toxicity.drop_toxic(docs, marks, {"junk": "quality = 0", "toxic": "toxic = 1"})
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(402) if i >= 400 or i % 4}
    nothing = toxicity.drop_toxic(docs, marks.limit(0), {"toxic": "toxic = 1"})
    assert nothing.count() == 402


def test_mix_keeps_targets_and_passes(spark):
    rng = random.Random(7)
    texts = [" ".join(["w"] * rng.randrange(0, 400)) for _ in range(300)] + [None]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    rows = mixing.words_taken(table(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    by_source = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"] == 2 * len(_words(texts[r["doc_id"]]))
        by_source.setdefault(sources[r["doc_id"]], []).append(r)
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    targets, left, open_ = {}, 1.5 * sum(sizes.values()), dict(weights)
    while True:  # share by weight; sources over twice their size stop there
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
            del open_[s]
    targets.update(share)
    for s, rs in by_source.items():
        assert rs[0]["target"] == pytest.approx(targets[s])
        assert abs(sum(r["taken"] for r in rs) - targets[s]) <= 1


def test_small_sources_reach_their_targets(spark):
    texts = [" ".join(["w"] * n) for n in (20, 20, 20, 20, 1, 5000)]
    rows = mixing.words_taken(table(spark, texts, ["a", "b", "c", "d", "e", "f"])).collect()
    assert all(abs(r["taken"] - r["target"]) <= 1 and r["taken"] > 0 for r in rows)


def test_mixed_texts_hold_the_words_taken(spark):
    texts = [" ".join(f"d{i}w{k}" for k in range(50)) for i in range(40)]
    docs = table(spark, texts, ["a", "b"] * 20)
    taken = sum(r["taken"] for r in mixing.words_taken(docs).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(len(r["text"].split()) for r in rows) == taken
    assert all(texts[r["doc_id"]].startswith(r["text"]) for r in rows)
    assert mixing.words_taken(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_against_brute_force(spark):
    texts = ["the cat sat on the mat " * 3, "The dog sat", None, "", "unseen zebra", "the cat\nsat on the rug"] * 5
    docs = table(spark, texts).withColumn("training", F.col("doc_id") % 6 != 4)
    counts, n_docs = {}, 0
    for i, text in enumerate(texts):
        if i % 6 != 4:
            n_docs += 1
            for w in [*_words(text), "end"]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in suffix_tree.score_documents(docs, "training").collect():
        tokens = [*_words(texts[r["doc_id"]]), "end"]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0


def test_rare_contexts_still_count_in_a_large_corpus(spark):
    rare = "vwxyz" * 20
    docs = table(spark, [rare] + ["abcd " * 600_000] * 4).withColumn("training", F.lit(True))
    got = {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(docs, "training").where("doc_id = 0").collect()}
    assert got[0] > -20  # 20 repeats tell each next byte, however much other text there is


def test_scores_do_not_depend_on_the_table_of_frequent_contexts(spark):
    texts = ["the cat sat on the mat " * 3, None, "", "unseen zebra", "the cat\nsat on the rug"] * 3
    docs = table(spark, texts).withColumn("training", F.col("doc_id") % 5 != 3)
    large, small = [{r["doc_id"]: r["score"] for r in suffix_tree.score_documents(docs, "training", bits).collect()} for bits in (21, 2)]
    assert small == pytest.approx(large, rel=1e-5)


def test_next_byte_probabilities_add_up_to_one():
    rng = random.Random(17)
    texts = ["".join(rng.choices("aab c", k=60)).encode() for _ in range(30)]
    found, n = suffix_tree._count(suffix_tree.text_grams(texts)[0])
    contexts = {int(g) & ((1 << 40) - 1) for g in found}
    every = sorted(c | b << 40 for c in contexts for b in range(256))
    known = dict(zip(found.tolist(), n.tolist()))
    pairs, counts = np.array(every), np.array([known.get(g, 0) for g in every])
    shares = suffix_tree.next_shares(pairs, counts, suffix_tree.DEPTH)
    order = np.argsort(pairs & ((1 << 40) - 1), kind="stable")
    assert shares[order].reshape(-1, 256).sum(axis=1) == pytest.approx(1)
    # Bytes that never follow change nothing for those that do.
    assert shares[np.searchsorted(pairs, found)] == pytest.approx(suffix_tree.next_shares(found, n, suffix_tree.DEPTH))


def test_near_groups_against_brute_force(spark):
    rng = random.Random(11)
    base = [f"w{rng.randrange(10_000)}" for _ in range(120)]
    texts = [None, "", "two words", "Two  words", "one two three four five"]
    for k in range(40):
        words = list(base)
        for _ in range(k // 8):
            words[rng.randrange(120)] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(10)]
    sets = []
    for text in texts:
        w = _words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    component = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                component[i] = component[j] = min(component[i], component[j])
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_from_one_template(spark, monkeypatch):
    """Pages that share three quarters of their text, some of them near copies; compared by rare shingles."""
    rng = random.Random(11)
    template = [f"t{k}" for k in range(90)]
    texts = [" ".join([*template[:rng.randrange(60, 91)], *(f"p{rng.randrange(10 ** 6)}" for _ in range(25))]) for _ in range(50)]
    texts += [f"{t} more{i}" for i, t in enumerate(texts[::5])] + [" ".join(t.split()[:-9]) for t in texts[::7]]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for _ in texts:  # smallest reachable id
        for i, j in itertools.combinations(range(len(texts)), 2):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                expected[i] = expected[j] = min(expected[i], expected[j])
    for most in (2, 1000):
        monkeypatch.setattr(near_dedup, "MOST_MEMBERS", most)
        got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
        assert [got[i] for i in range(len(texts))] == expected


def test_altered_copies_are_compared_with_the_text_they_come_from(spark, monkeypatch):
    """Copies too different from each other to be linked, whose common text comes last."""
    rng, compared = random.Random(4), []
    common = [f"t{k}" for k in range(200)]
    texts = [" ".join(f"x{i}-{k}" if k in places else w for k, w in enumerate(common))
             for i, places in enumerate(rng.sample(range(5, 195), 4) for _ in range(60))] + [" ".join(common)]
    verified = near_dedup._verified
    monkeypatch.setattr(near_dedup, "MOST_MEMBERS", 2)
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    got = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["component_id"] for r in got} == {0}
    assert sum(compared) < 5 * len(texts)  # of 1,830 pairs


def test_texts_to_compare_are_found_without_moving_the_others(spark):
    docs = spark.range(0, 60_000, 2).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    wanted = docs.where("doc_id % 30 = 0").select("doc_id")
    likely = near_dedup._likely_in(docs.unionByName(spark.createDataFrame([(None, "no id")], "doc_id long, text string")), wanted)
    got = {r["doc_id"] for r in likely.collect()}
    assert {r["doc_id"] for r in wanted.collect()} <= got
    assert len(got) < 2_000 + 28_000 / 8
    assert "SortMergeJoin" not in likely._jdf.queryExecution().executedPlan().toString()
    assert near_dedup._likely_in(docs, wanted.limit(0)).isEmpty()


def test_sketches_keep_pairs_at_the_limit():
    rng = np.random.default_rng(19)
    one = rng.integers(0, 1 << 32, (20_000, near_dedup.BANDS * near_dedup.ROWS), dtype=np.uint32)
    other = np.where(rng.random(one.shape) < near_dedup.LEAST_PERCENT / 100, one, rng.integers(0, 1 << 32, one.shape, dtype=np.uint32))
    different = np.bitwise_count((near_dedup.odd_sketches(one) ^ near_dedup.odd_sketches(other)).view(np.uint64)).sum(axis=1)
    assert different.mean() + 5 * different.std() <= near_dedup.most_different_bits()


def test_personal_data_spans(spark):
    # Made-up contacts and numbers; the card number only satisfies the check digit.
    known = "Call +1 (555) 010-9999 or mail a.b@mail.example.com. From 10.0.0.255, 300.1.1.1, card 4111 1111 1111 1111."
    again = "é +1 (555) 010-9999 is the number, again 555-010-9999 ok"
    got = {r["doc_id"]: r for r in pii.find_personal_data(table(spark, [known, None, "", "nothing 12 here", again] * 4)).collect()}
    assert tuple(got[0])[1:5] == (1, 1, 1, 1)
    spans = got[0]["spans"].split(",")
    found = {s.split(":")[0]: known[int(s.split(":")[1]):int(s.split(":")[2])] for s in spans}
    assert found == {"email": "a.b@mail.example.com", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    assert [got[i]["spans"] for i in (1, 2, 3)] == ["", "", ""]
    assert got[4]["n_phone"] == 1
    start = again.index("555-010")
    assert got[4]["spans"] == f"phone:2:19,phone:{start}:{start + 12}"  # the repeated mention is the field's


@pytest.mark.parametrize("copies", [1, 300])
def test_every_repeat_of_a_number_is_found(spark, copies):
    # Made-up numbers: repeats before and after the full one, among other numbers of the same shape.
    text = "555-010-9999 or " * 3 + "+1 (555) 010-9999 or " + "7 555-010-9999 or " * 7
    others = [f"part 9 {200 + i}-{300 + i}-{4000 + i} and again {200 + i}-{300 + i}-{4000 + i}" for i in range(50)]
    got = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(table(spark, ([text] + others) * copies)).collect()}
    found = [text[int(a):int(b)] for _, a, b in (s.split(":") for s in got[0].split(","))]
    assert sorted(found) == ["+1 (555) 010-9999"] + ["555-010-9999"] * 10
    assert not any(got[i] for i in range(1, 51))


def test_pattern_search_equals_the_plain_patterns():
    rng = random.Random(13)
    plain_ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("a1@.+ é-", k=rng.randrange(24)))
        spans = pii.base_spans(text)
        assert [s[1:] for s in spans if s.kind == 0] == [m.span() for m in pii.PATTERNS["email"].finditer(text)]
        numbers = "".join(rng.choices("12.. a", k=rng.randrange(24)))
        assert [s[1:] for s in pii.base_spans(numbers) if s.kind == 1] == [
            m.span() for m in plain_ip.finditer(numbers) if all(int(p) <= 255 for p in m[0].split("."))]


def test_long_runs_are_searched_in_linear_time():
    text = "a" * 500_000 + " x@y.zz " + "1" * 500_000 + " 1.2.3.4 " + "b" * 300_000 + "1"
    assert [s.kind for s in pii.base_spans(text)] == [0, 1]
    assert len(pii.tokens_of(text)) == 4
    assert not pii.is_valid("ip", "1.2.3.²")
