"""Exact results: chunk recipes, token ids, fingerprints and chat turns against plain Python."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, table
from tremor.llm import bpe, chat, common, exact_dedup, fingerprints, mixing, near_dedup


def _codec(leaf_chars):
    with open(bpe.default_rank_path(), "rb") as f:
        return bpe.TreeCodec(f.read(), leaf_chars)


@pytest.mark.parametrize("id_bytes", [1, 16])
def test_equal_texts_form_groups(spark, id_bytes):
    """Identifiers of one byte collide among many chunks, so they are verified and lengthened."""
    texts = ["same", None, "", "same"] + [f"text {i % 300}" for i in range(600)]
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(table(spark, texts), id_bytes).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(group), len(group), i == max(group))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_dedup_keeps_one_row_and_all_columns(spark, odd_texts):
    docs = table(spark, odd_texts)
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs.limit(2)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 7, 8, 9]
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_with_repeated_or_null_ids_are_judged_alone(spark):
    rows = [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "d"), (8, "a"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] or "" for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["", "a", "b", "c", "d"]
    long = " ".join(f"w{k}" for k in range(100))
    near = spark.createDataFrame([(None, long), (7, long + " end"), (7, "other"), (None, "x y")], "doc_id long, text string")
    assert sorted(r["text"] for r in near_dedup.drop_near_duplicates(near).collect()) == ["other", long, "x y"]
    mixed = mixing.mixed_documents(docs.selectExpr("*", "'s' source", "1 size", "2 _end"))
    assert mixed.columns == ["doc_id", "text", "source", "size", "_end"]
    assert {r["text"] for r in mixed.collect()} <= {"a", "b", "c", "d"} and mixed.count() == 9


def test_chunks_cover_the_text():
    text = np.random.default_rng(1).integers(0, 256, 300_000, dtype=np.uint8).tobytes() + bytes(200_000)
    bounds = exact_dedup.chunk_bounds(text)
    assert bounds[-1] == len(text) and all(0 < b - a <= exact_dedup.MAX_CHUNK_BYTES for a, b in zip([0, *bounds], bounds))


@pytest.mark.parametrize("leaf_chars", [1, 7, 40])
def test_tree_encoding_equals_the_plain_one(leaf_chars):
    codec = _codec(leaf_chars)
    plain: tiktoken.Encoding = codec._encoding
    texts = ["", " ", "it's we'll 'r 're  end   ", "a\n\n  b\t c 123 45six!? ...", "ünï çödé 日本語 🙂 x" * 5, "x" * 200, "  " * 50 + "y",
             "He said:  'tis 12  'd\r\n" * 9]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_encoded_documents_round_trip(spark, odd_texts):
    encoded = bpe.encode_documents(table(spark, odd_texts), leaf_chars=1000)
    back = {r["doc_id"]: r["text"] for r in bpe.decode_documents(encoded).collect()}
    assert back == {i: t or "" for i, t in enumerate(odd_texts)}


def test_token_ids_of_a_few_texts_are_held_at_a_time(spark, monkeypatch):
    """Thousands of texts arrive in one batch; their ids leave in batches of about the set size."""
    handed = []
    monkeypatch.setattr(bpe, "map_batches", lambda df, function, schema, most_bytes=None: handed.append(most_bytes) or df)
    docs = table(spark, ["one two three"])
    bpe.encode_documents(docs)
    assert handed == [common.PART_BYTES]
    texts = spark.range(5000).coalesce(1).select(F.lit("x" * 1000).alias("text"))
    rows = common.map_batches(texts, lambda b: pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]), "n long", 100_000)
    sizes = [r["n"] for r in rows.collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 100


def test_peeling_recovers_the_difference():
    texts = ["\n".join(f"line {i}" for i in range(n)).encode() for n in (0, 5, 400)]
    a, b, c = fingerprints.passage_digests(texts)
    assert [len(x) for x in (a, b, c)] == [0, 5, 400]
    owner, digests, sign, done = fingerprints.peel(fingerprints.sketch([b], 64) - fingerprints.sketch([a], 64))
    assert done.all() and set(digests) == set(b) and (sign == 1).all()
    assert fingerprints.likeness([a, b, b, c], [a, a, c, b]).tolist() == [1.0, 0.0, 5 / 400, 5 / 400]


def test_published_fingerprints_give_the_likeness(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 50, rng.integers(1, 3000))) for _ in range(60)]
    texts += ["", None, "one line", "a\n" * 40, "\n".join(f"line {k}" for k in range(3000))]
    rows = fingerprints.fingerprint_edits(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    untold = 0
    for row in rows:
        told = fingerprints.compare(row["fingerprint"], row["edited_fingerprint"])
        untold += told is None
        assert told is None or told == pytest.approx(row["near_edited"])
        assert fingerprints.compare(row["fingerprint"], row["fingerprint"]) == 1.0
    assert untold <= 1
    same = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_edits(table(spark, texts[:3] * 2)).collect()}
    assert same[0] == same[3] == next(r["fingerprint"] for r in rows if r["doc_id"] == 0)


def test_edits_take_the_next_document(spark, odd_texts):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table(spark, odd_texts)).collect()}
    plain = [t or "" for t in odd_texts]
    for i, text in enumerate(plain):
        edited = text[:len(text) - len(text) // 2] + plain[i - 1][:len(text) // 2]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[4]["fingerprint"] != got[8]["fingerprint"]
    assert got[7]["near_next"] == 1.0
    assert fingerprints.fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_read_back():
    # Made-up turns that hold the template's own marks.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|x <\\\\|"), ("a\nb\\n", ""), ("assistant", "<")]
    text, spans = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == ["<\\|x <\\\\|", "<"]


def test_best_branch_of_a_reply_tree(spark):
    # tree 1: 1 -> 2 -> (3, 4 -> 5); the branch over 4 has the better mean score. tree 2: a lone message.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 1.0), (1, 3, 2, 0.0), (1, 4, 2, 2.0), (1, 5, 4, 2.0), (2, 9, 77, None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double")
    got = sorted((r["tree"], r["branch"], r["position"], r["node"]) for r in chat.best_paths(messages, 2).collect())
    assert got == [(1, 1, 0, 1), (1, 1, 1, 2), (1, 1, 2, 4), (1, 1, 3, 5), (1, 2, 0, 1), (1, 2, 1, 2), (1, 2, 2, 3), (2, 1, 0, 9)]


def test_cycles_and_clashing_columns(spark):
    rows = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (2, 1, None), (2, 2, 1), (3, 5, 5)]
    messages = spark.createDataFrame([(*r, 1.0, "x", "y", 7) for r in rows],
                                     "tree long, node long, parent long, score double, branch string, position string, _size int")
    got = sorted((r["tree"], r["branch"], r["position"], r["node"]) for r in chat.best_paths(messages).collect())
    assert got == [(2, 1, 0, 1), (2, 1, 1, 2)]
    turns = messages.withColumn("role", messages["branch"]).withColumn("text", messages["position"])
    assert [chat.parse_turns(r["formatted"]) for r in chat.format_conversations(turns).collect()] == [[("x", "y")] * 2]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_form_one_thread(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (7, 1, "user", "bye")]
    formatted = chat.format_conversations(chat.reply_chains(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    turns = {r["tree"]: chat.parse_turns(r["formatted"]) for r in formatted.collect()}
    assert turns == {None: [("user", "hi"), ("assistant", "hello")], 7: [("user", "bye")]}


def test_long_thread_keeps_its_order(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", None if t == 3 else f"t{t}") for t in range(70)]
    formatted = chat.format_conversations(chat.reply_chains(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    turns = chat.parse_turns(formatted.first()["formatted"])
    assert turns == [(r[2], r[3] or "") for r in rows]
