"""Near-duplicate groups by MinHash bands, odd sketches and exact verification.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75, and groups are the connected components of these links.

1. Documents with the same shingle set collapse into the one with the smallest id.
2. Each set gets ``BANDS`` band keys of ``ROWS`` MinHash values. Sets that share a key
   are candidates; a pair at the limit shares none with a probability of 2 in 100,000.
3. The MinHash values are also folded into an *odd sketch*: each flips one bit of a
   small bitmap. The number of bits in which two bitmaps differ tells how many values
   differ, precisely enough to drop pairs well below the limit without their sets.
4. What remains is verified on the full sets.

Pairs are not listed within a bucket. First, every member is compared with the
bucket's most central one only, which joins the copies of one text into one component.
Then, only members of different components are compared: all of them in small buckets,
and in large ones, which hold pages made from one template, those that share a rare shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import PART_BYTES, blocks, keep_documents, map_batches, mix, stored, text_values, word_hashes
from tremor.operators.components import connected_components

SHINGLE_WORDS = 5
#: Least similarity in percent.
LEAST_PERCENT = 75
BANDS, ROWS = 40, 5
#: 64-bit words of an odd sketch.
SKETCH_WORDS = 8
#: Pairs whose sketches put them below this similarity are dropped: five standard errors under the limit.
SKETCH_LEAST = 0.54
#: Members of a bucket up to which all are compared with each other.
MOST_MEMBERS = 256

_CELLS = 1 << 20  # counters for shingle frequencies
_HASHES = BANDS * ROWS
_BITS = 64 * SKETCH_WORDS
_rng = np.random.default_rng(20240607)
_FLIP = _rng.integers(0, 1 << 32, _HASHES, dtype=np.uint32)
_FACTOR = _rng.integers(0, 1 << 32, _HASHES, dtype=np.uint32) | np.uint32(1)
_SALT = _rng.integers(0, 1 << 63, _HASHES, dtype=np.uint64)
_SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a text of fewer words is one shingle, without words none."""
    out = []
    for a, b in blocks(texts):
        words, starts = word_hashes(texts[a:b])
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled = mix(rolled + words[k:k + len(rolled)])
        for i, j in zip(starts[:-1], starts[1:]):
            if j - i >= SHINGLE_WORDS:
                out.append(np.unique(rolled[i:j - SHINGLE_WORDS + 1]))
            else:
                short = np.full(min(1, j - i), j - i, dtype=np.uint64)
                for word in words[i:j]:
                    short = mix(short ^ word)
                out.append(short)
    return out


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values (columns) of non-empty sets (rows)."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    out = np.empty((len(sets), _HASHES), dtype=np.uint32)
    for k in range(_HASHES):
        out[:, k] = np.minimum.reduceat((values ^ _FLIP[k]) * _FACTOR[k], starts)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ."""
    salted = mix(samples.astype(np.uint64) + _SALT).reshape(len(samples), BANDS, ROWS)
    return mix(salted.sum(axis=2, dtype=np.uint64)).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of each row of MinHash values, as 64-bit words."""
    bits = (mix(samples.astype(np.uint64) ^ _SALT) % np.uint64(_BITS)).astype(np.int64)
    flips = np.bincount((bits + np.arange(len(bits))[:, None] * _BITS).ravel(), minlength=len(bits) * _BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(len(bits), _BITS), axis=1).view("<i8")


def most_different_bits(similarity: float = SKETCH_LEAST) -> int:
    """Differing bits expected at a similarity: the inverse of the sketch's estimate."""
    differing = 2 * _HASHES * (1 - similarity)
    return int(np.ceil(_BITS / 2 * (1 - np.exp(-2 * differing / _BITS))))


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_id`` (null without words), ``bands`` and the sketch ``s0`` to ``s7``."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_values(batch.column(1))
        ids, sizes = [None] * len(texts), np.zeros(len(texts), dtype=np.int64)
        bands, sketches = np.zeros((len(texts), BANDS), dtype=np.int64), np.zeros((len(texts), SKETCH_WORDS), dtype=np.int64)
        for a, b in blocks(texts):
            sets = shingle_sets(texts[a:b])
            full = [i for i, s in enumerate(sets) if len(s)]
            sizes[a:b] = [len(s) for s in sets]
            if full:
                samples, at = minhashes([sets[i] for i in full]), np.array(full) + a
                bands[at], sketches[at] = band_keys(samples), odd_sketches(samples)
            for i in full:
                ids[a + i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(ids, pa.binary()), lists, *map(pa.array, sketches.T.copy())],
            ["doc_id", "n_shingles", "set_id", "bands", *_SKETCH])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), sign,
                       f"doc_id {kind}, n_shingles long, set_id binary, bands array<long>, " + ", ".join(f"{s} long" for s in _SKETCH),
                       PART_BYTES)


def _with_centers(members: DataFrame) -> DataFrame:
    """``members`` of buckets with the ``center`` of each: its document with the most company over all its buckets.

    Among altered copies of one text, this is the least altered one, which is linked with more of
    the others than any. An arbitrary center would leave most of them apart, to be compared in pairs.
    """
    company = members.groupBy("doc_id").agg(F.sum("members").alias("company"))
    centers = members.join(company, "doc_id").groupBy("key").agg(
        F.min(F.struct(-F.col("company"), "doc_id")).alias("_first")).select("key", F.col("_first.doc_id").alias("center"))
    return stored(members.join(centers, "key"), "bucket-centers")


def _sketch_of(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.col("doc_id").alias(name), *[F.col(s).alias(f"{name}_{s}") for s in _SKETCH])


def _are_near(a: str, b: str) -> Column:
    """Whether two sketches differ in few enough bits."""
    different = [F.bit_count(F.col(f"{a}_{s}").bitwiseXOR(F.col(f"{b}_{s}"))) for s in _SKETCH]
    return reduce(Column.__add__, different) <= most_different_bits()


def _likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less about nine in ten of the rows whose doc_id is not in ``ids``.

    A join would send every text over the network to find a few. So the ids' hashes are marked in
    bitmaps first, two bytes for each id, which every task can hold and look its rows up in.
    """
    width = max(1, 16 * ids.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(width))
    marks = ids.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket")).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets (``doc_id``, ``shingles``) of the documents in ``ids``."""
    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.tobytes() for s in shingle_sets(text_values(batch.column(1)))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = stored(ids.distinct(), "compared-ids")
    needed = _likely_in(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id", "left_semi")
    return stored(map_batches(needed, read, f"doc_id {kind}, shingles binary", PART_BYTES), "shingle-sets")


def are_linked(x: bytes, y: bytes) -> bool:
    """Whether two full shingle sets are similar enough."""
    both = np.sort(np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= LEAST_PERCENT * (len(both) - shared)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are linked, by the full ``sets`` of their documents."""
    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = [are_linked(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        return batch.select([0, 1]).filter(pa.array(linked))

    kind = sets.schema["doc_id"].dataType.simpleString()
    rows = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return stored(map_batches(rows.select("a", "b", "x", "y"), compare, f"a {kind}, b {kind}", PART_BYTES), "near-links")


def _links_between(placed: DataFrame, firsts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of one bucket in different components.

    ``placed`` has ``key``, ``doc_id`` and ``component``. Within a small bucket every two
    members are compared. Large ones hold documents with much text in common, so their
    members are compared only where they share one of their rarest shingles.
    """
    mixed = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high and n > 2").select("key", (F.col("n") > MOST_MEMBERS).alias("large"))
    apart = stored(placed.join(mixed, "key"), "mixed-buckets")
    known = firsts.join(sets, "doc_id").select("doc_id", "bands", F.array(*_SKETCH).alias("sketch"), "shingles")
    groups = apart.where("not large").join(known, "doc_id").repartition("key").sortWithinPartitions("key")
    columns = ["key", "doc_id", "component", "bands", "sketch", "shingles"]
    kind = sets.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = table.column(0).to_numpy()
            heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else [0]
            yield _links_in_groups(table.slice(0, heads[-1]), heads)
            held = table.slice(heads[-1])  # the last group may go on in the next batch
        if held is not None:
            yield _links_in_groups(held, [0, len(held)])

    links = stored(groups.select(columns).mapInArrow(compare, f"a {kind}, b {kind}").distinct(), "near-links")
    large = stored(apart.where("large").select("doc_id", "component").distinct(), "large-bucket-members")
    if large.isEmpty():
        return links
    pairs = _pairs_by_rare_shingles(large, sets.join(large, "doc_id", "left_semi"), firsts)
    return links.unionByName(_verified(pairs, sets)).distinct()


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``key``, ``early`` and ``left``: the rarest shingles of each set, the first of them ``early``.

    ``left`` counts the shingles of the set from this one on.

    With the shingles of all sets in one fixed order, two linked sets share an early one of
    the smaller set that is among those of the larger (the prefix filter of PPJoin; Xiao et
    al., 2008). Any order gives all links; with frequent shingles last, few other sets share
    a key. Frequencies are counted in a table of fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, dtype=np.int64)
        for batch in batches:
            for shingles in batch.column(0).to_pylist():
                np.add.at(total, _cell(np.frombuffer(shingles, np.uint64)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    counted = sets.select("shingles").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(_CELLS, dtype=np.int64)
    frequency[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, early = [], [], []
        for text in batch.column(1).to_pylist():
            shingles = np.frombuffer(text, np.uint64)
            order = np.lexsort((shingles, shared.value[_cell(shingles)]))
            needed = -(-LEAST_PERCENT * len(shingles) // 100)
            shared_at_least = -(-2 * LEAST_PERCENT * len(shingles) // (100 + LEAST_PERCENT))  # with a set no smaller
            sizes.append(len(shingles))
            early.append(len(shingles) - shared_at_least + 1)
            keys.append(shingles[order[:len(shingles) - needed + 1]].view(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(early, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "size", "n_early", "keys"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    chosen = map_batches(sets.select("doc_id", "shingles"), choose, f"doc_id {kind}, size long, n_early long, keys array<long>")
    return chosen.select("doc_id", "size", "n_early", F.posexplode("keys").alias("place", "key")).select(
        "doc_id", "size", "key", (F.col("place") < F.col("n_early")).alias("early"), (F.col("size") - F.col("place")).alias("left"))


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(_CELLS)).astype(np.int64)


def _pairs_by_rare_shingles(members: DataFrame, sets: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of members in different components that share a rare shingle and may be linked.

    Two sets share no shingle before their first common one, so what is left from there on
    limits how many they can share (the positional filter of PPJoin). An altered copy, whose own
    shingles are rare and come first, is thus not paired with the whole group it just fails to join.
    """
    keyed = stored(_rarest_shingles(sets), "rare-shingles")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max("early").alias("early")).where("n > 1 and early").select("key")
    rows = keyed.join(shared, "key").join(members, "doc_id")
    a, b = (rows.select("key", "early", F.col("left").alias(f"{x}_left"), F.struct("size", "doc_id").alias(x), F.col("component").alias(f"{x}_component")) for x in ("a", "b"))
    pairs = a.where("early").join(b.drop("early"), "key").where(
        (F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component"))
        & (100 * F.col("a.size") >= LEAST_PERCENT * F.col("b.size"))
        & ((100 + LEAST_PERCENT) * F.least("a_left", "b_left") >= LEAST_PERCENT * (F.col("a.size") + F.col("b.size")))).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    sketches = stored(firsts.join(members, "doc_id", "left_semi").select("doc_id", *_SKETCH), "sketches")
    return stored(pairs.join(_sketch_of(sketches, "a"), "a").join(_sketch_of(sketches, "b"), "b").where(
        _are_near("a", "b")).select("a", "b"), "near-pairs")


def _links_in_groups(table: pa.Table, heads: Sequence[int]) -> pa.RecordBatch:
    """Links in each group of rows, from one of ``heads`` to the next, as ids with the smaller first."""
    key, ids, component = (table.column(k).to_numpy() for k in range(3))
    bands = np.array(table.column(3).to_pylist(), dtype=np.int64).reshape(len(table), BANDS)
    sketch = np.array(table.column(4).to_pylist(), dtype=np.int64).reshape(len(table), SKETCH_WORDS).view(np.uint64)
    shingles, most, found = table.column(5).to_pylist(), most_different_bits(), []
    for start, end in zip(heads[:-1], heads[1:]):
        for i in range(start, end - 1):
            rest = slice(i + 1, end)
            near = np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1) <= most
            near &= component[rest] != component[i]
            for j in np.flatnonzero(near) + i + 1:
                if bands[i][(bands[i] == bands[j]).argmax()] == key[i] and are_linked(shingles[i], shingles[j]):
                    found.append(sorted((int(ids[i]), int(ids[j]))))
    pairs = np.array(found, dtype=ids.dtype).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of every linked document."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    found = connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return stored(found.select(F.col("node").alias("doc_id"), "component"), "near-components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest doc_id reachable over links, and its document is
    ``kept``. Texts that are null or have no words are linked with nothing, and so are
    rows without a doc_id. Rows that repeat a doc_id count as one document with several texts; see
    :func:`drop_near_duplicates` for tables where ids repeat.
    """
    rows = stored(signatures(docs), "signatures")
    sets = stored(rows.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "shingle-set-ids")
    firsts = rows.join(sets.select("set_id", F.col("first").alias("doc_id")), ["set_id", "doc_id"], "left_semi")
    bands = firsts.select("doc_id", F.explode("bands").alias("key"))
    buckets = bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = _with_centers(stored(bands.join(buckets, "key"), "shared-buckets"))

    sketches = stored(firsts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", *_SKETCH), "sketches")
    star = members.where("doc_id != center").select(
        F.least("center", "doc_id").alias("a"), F.greatest("center", "doc_id").alias("b")).distinct()
    star = stored(star.join(_sketch_of(sketches, "a"), "a").join(_sketch_of(sketches, "b"), "b").where(
        _are_near("a", "b")).select("a", "b"), "near-pairs")
    # The sets of all pairs to verify, here and below, are made in one pass over the texts.
    compared = members.where("members > 2").select("doc_id").unionByName(star.select(F.explode(F.array("a", "b")).alias("doc_id")))
    shingles = _shingles_of(docs, compared)
    links = _verified(star, shingles)
    components = _components(links)

    # Members of one bucket that are still apart may be linked without either being its center.
    placed = members.join(components, "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    more = _links_between(placed, firsts, shingles)
    if not more.isEmpty():
        known = components.where("doc_id != component").select(F.col("component").alias("a"), F.col("doc_id").alias("b"))
        components = _components(known.unionByName(more))

    grouped = sets.join(components.withColumnRenamed("doc_id", "first"), "first", "left").where(
        "copies > 1 or component is not null").select("set_id", F.coalesce("component", "first").alias("_component"))
    component = F.coalesce("_component", "doc_id")
    return rows.select("doc_id", "n_shingles", "set_id").join(stored(grouped, "near-groups"), "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    return keep_documents(docs, lambda rows: near_duplicates(rows).where("kept"))
