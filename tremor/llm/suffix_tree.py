"""Language-model scores from a probabilistic suffix tree.

The model spells texts byte by byte: words in lower case, a space after each, then an
end sign. A context of up to five bytes is a state of the tree when it occurs often
enough and the bytes that follow it diverge from those that follow its own suffix. Both
limits are absolute, so what a small corpus teaches still counts in a larger one, and
the tree grows with the corpus. Next-byte distributions are smoothed with those of the
suffix, the more so the more different bytes follow (Witten-Bell). Scoring always uses
the longest state that the text so far ends in.

The tree is a Spark table: one row for each context and next byte in any text, with the
byte's probability in the longest state. Contexts of up to two bytes are few and are
settled on the driver; each longer branch is settled on an executor.

As a yardstick, texts are also scored with smoothed word frequencies. Words are known
by 64-bit hashes. For both scores, a table of fixed size with the frequent items settles
most of them in place; all others are joined with their rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import blocks, map_batches, stored, text_values, word_hashes
from tremor.session import ship_package

DEPTH = 5
#: A context is a state when it occurs at least this often in the corpus ...
LEAST_COUNT = 2
#: ... and its own distribution saves at least this many nats over all its occurrences.
LEAST_GAIN = 1.0
#: Slots of the table of frequent words, and of that of frequent contexts with their next byte.
SLOT_BITS = 19
GRAM_SLOT_BITS = 21

_END = b"\n"  # cannot occur inside the spelled text
_COUNT_BYTES = 1 << 22
#: Contexts of this many bytes are settled on the driver.
_TOP = 2
#: Rows of the tree that one call settles, about.
_BRANCH_ROWS = 50_000


def _spelled(text: bytes) -> bytes:
    return _END * DEPTH + b" ".join([*text.lower().split(), _END])


def _count(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs, or the sums of their weights."""
    if weights is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    total = np.diff(np.append(first, len(values))) if weights is None else np.add.reduceat(weights, first)
    return values[first], total


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every ``DEPTH`` bytes with the byte after them, packed into integers (oldest byte lowest), and each text's first one's index."""
    spelled = [_spelled(t) for t in texts]
    data = b"".join(spelled) + bytes(8)
    n = len(data) - 8 - DEPTH
    grams = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,)) & np.uint64((1 << 8 * (DEPTH + 1)) - 1)
    # Windows that run into the next text's leading end signs predict nothing.
    sizes = np.array([len(t) for t in spelled])
    keep = np.ones(n, dtype=bool)
    for k in range(DEPTH):
        keep[np.cumsum(sizes)[:-1] - DEPTH + k] = False
    return grams[keep].astype(np.int64), np.concatenate(([0], np.cumsum(sizes - DEPTH)))


def _corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind`` (0: word hash, 1: byte context with next byte), ``item`` and its count ``n`` over the training texts.

    Contexts that only other texts hold are there too, with a count of 0.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        none = np.zeros(0, dtype=np.int64)
        found, texts = {0: [(none, none)], 1: [(none, none)]}, {True: [], False: []}
        for text, training in zip(text_values(batch.column(0)), batch.column(1).to_pylist()):
            texts[bool(training)].append(text)
        for training, some in texts.items():
            for a, b in blocks(some, _COUNT_BYTES):
                grams, n = _count(text_grams(some[a:b])[0])
                found[1].append((grams, n * training))
        for a, b in blocks(texts[True]):
            found[0].append(_count(word_hashes(texts[True][a:b])[0].view(np.int64)))
        kinds, items, counts = [], [], []
        for kind, parts in found.items():
            values, n = _count(*map(np.concatenate, zip(*parts)))
            kinds.append(np.full(len(values), kind, dtype=np.int8))
            items.append(values)
            counts.append(n)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in (kinds, items, counts)], ["kind", "item", "n"])

    rows = map_batches(docs.select("text", "training"), count, "kind byte, item long, n long")
    return stored(rows.groupBy("kind", "item").agg(F.sum("n").alias("n")), "corpus-counts")


def next_shares(pairs: np.ndarray, n: np.ndarray, depth: int, top: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Probability of each pair's next byte in the longest state that its context ends in.

    ``pairs`` are distinct and ascending: contexts of ``depth`` bytes (oldest lowest)
    below their next byte; ``n`` are their counts. All pairs seen with a context must be
    there. ``top`` holds the pairs of ``_TOP`` bytes with their probabilities, if known.
    """
    if not depth:
        return (n + 0.5) / (n.sum() + 128)
    shorter = pairs >> 8
    if top and depth == _TOP + 1:
        parent = top[1][np.searchsorted(top[0], shorter)]
    else:
        suffixes, total = _count(shorter, n)
        parent = next_shares(suffixes, total, depth - 1, top)[np.searchsorted(suffixes, shorter)]
    context = np.unique(pairs & ((1 << 8 * depth) - 1), return_inverse=True)[1]
    total = np.bincount(context, n)
    unlike = np.maximum(np.bincount(context, n > 0), 1)  # many next bytes: trust the suffix more
    own = (n + unlike[context] * parent) / (total + unlike)[context]
    # Bytes without a pair keep the suffix's probabilities, all scaled alike.
    scale, others = unlike / (total + unlike), np.maximum(1 - np.bincount(context, parent), 0)
    gain = np.bincount(context, own * np.log(own / parent)) + others * scale * np.log(scale)
    kept = (total >= LEAST_COUNT) & (gain * total >= LEAST_GAIN)
    return np.where(kept[context], own, parent)


def _gram_slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return ((grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32)


def fit_tree(counts: DataFrame, slot_bits: int = GRAM_SLOT_BITS) -> DataFrame:
    """The tree from :func:`_corpus_counts`: ``item`` (context and next byte), ``n``, ``slot`` and ``log10`` probability."""
    grams = counts.where("kind = 1").select("item", "n")
    pairs = grams.groupBy(F.shiftright("item", 8 * (DEPTH - _TOP)).alias("pair")).agg(
        F.sum("n").alias("n"), F.count("*").alias("rows")).orderBy("pair").toArrow().to_pandas()
    top = pairs["pair"].to_numpy(np.int64), next_shares(pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64), _TOP)
    shared = grams.sparkSession.sparkContext.broadcast(top)

    def settle(branch: pa.Table) -> pa.Table:
        items, n = branch["item"].to_numpy(), branch["n"].to_numpy()
        order = np.argsort(items)
        items, n = items[order], n[order]
        log10 = np.log10(next_shares(items, n, DEPTH, shared.value))
        return pa.table({"item": items, "n": n, "slot": _gram_slots(items, slot_bits), "log10": log10})

    # A branch: all contexts with the same last bytes, one more than the driver has settled.
    branch = F.shiftright("item", 8 * (DEPTH - _TOP - 1)).bitwiseAND((1 << 8 * (_TOP + 1)) - 1)
    groups = 64 + int(pairs["rows"].sum()) // _BRANCH_ROWS
    ship_package(grams.sparkSession)
    settled = grams.groupBy(F.pmod(F.xxhash64(branch), F.lit(groups)).alias("branch")).applyInArrow(
        settle, "item long, n long, slot int, log10 double")
    return stored(settled, "suffix-tree")


def score_documents(docs: DataFrame, training: str, gram_slot_bits: int = GRAM_SLOT_BITS) -> DataFrame:
    """Score every row of ``docs`` with a tree and word frequencies learned from those where ``training`` holds.

    ``training`` is a boolean column of ``docs``. Returns ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies, 0.1 added to each count) and ``score`` (the
    tree), both log10. A null text counts as empty. Repeated rows are scored each.
    """
    counts = _corpus_counts(docs.select("text", F.col(training).alias("training")))
    words = counts.where("kind = 0")
    n_docs = docs.where(training).count()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = sums[0] + n_docs, sums[1] + bool(n_docs)
    slot = F.shiftrightunsigned("item", 64 - SLOT_BITS)
    frequent = words.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "item")).alias("w")).select("slot", "w.*").toArrow().to_pandas()
    items, seen = np.zeros(1 << SLOT_BITS, dtype=np.int64), np.zeros(1 << SLOT_BITS)
    items[frequent["slot"]], seen[frequent["slot"]] = frequent["item"], frequent["n"]
    del frequent
    tree = fit_tree(counts, gram_slot_bits)
    frequent = tree.groupBy("slot").agg(F.max(F.struct("n", "item", "log10")).alias("g")).select("slot", "g.item", "g.log10").toArrow().to_pandas()
    grams, log10 = np.full(1 << gram_slot_bits, -1, dtype=np.int64), np.zeros(1 << gram_slot_bits, dtype=np.float32)
    grams[frequent["slot"]], log10[frequent["slot"]] = frequent["item"], frequent["log10"]
    del frequent
    shared = docs.sparkSession.sparkContext.broadcast((grams, log10, items, seen))
    end_score = float(np.log10(n_docs + 0.1))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, log10, items, seen = shared.value
        texts = text_values(batch.column(1))
        scores, sizes, known, base, others, rare = [], [], [], [], [], []
        for a, b in blocks(texts):
            hashes, starts = word_hashes(texts[a:b])
            at = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            hashes = hashes.view(np.int64)
            n = np.where(items[at] == hashes, seen[at], 0.0)
            hit = n > 0
            before = np.concatenate(([0], np.cumsum(hit)))
            part = np.concatenate(([0.0], np.cumsum(np.where(hit, np.log10(n + 0.1), 0.0))))
            sizes.append(np.diff(starts) + 1)
            known.append(np.diff(before[starts]))
            base.append(np.diff(part[starts]))
            missed, cuts = hashes[~hit], (np.arange(len(hashes) + 1) - before)[starts]
            others += [missed[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
            found, starts = text_grams(texts[a:b])
            at = _gram_slots(found, gram_slot_bits)
            hit = grams[at] == found
            part = np.concatenate(([0.0], np.cumsum(np.where(hit, log10[at], 0), dtype=np.float64)))
            scores.append(np.diff(part[starts]))
            missed, cuts = found[~hit], np.concatenate(([0], np.cumsum(~hit)))[starts]
            rare += [missed[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(np.concatenate(x)) for x in (sizes, known, base, scores)],
             pa.array(others, pa.list_(pa.int64())), pa.array(rare, pa.list_(pa.int64()))],
            ["doc_id", "n_tokens", "n_known", "base", "score", "others", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(map_batches(
        docs.select("doc_id", "text"), score,
        f"doc_id {kind}, n_tokens long, n_known long, base double, score double, others array<long>, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    others = scored.select("row", F.explode("others").alias("item")).join(words.select("item", "n"), "item", "left")
    rest = others.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_base"), F.count("n").alias("_known"))
    rare = scored.select("row", F.explode("rare").alias("item")).join(tree.select("item", "log10"), "item")
    rare = rare.groupBy("row").agg(F.sum("log10").alias("_score"))
    scale = float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    return scored.join(rest, "row", "left").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(n_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0)) + end_score - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"))
