"""Fill-in-the-middle texts against cuts found by a regular expression over the whole text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, table
from tremor.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _ends(text):
    return [0] + [m.end() for m in UNIT.finditer(text)]


def test_cuts_of_every_block_size():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("ab é漢😀 \n\t", k=rng.randrange(0, 60)))
        ends = _ends(text)
        for block in (1, 3, 8, 64):
            tree = infill.BlockTree(text.encode(), block)
            assert tree.units == len(ends) - 1
            for k, end in enumerate(ends):
                assert tree.cut(k) == (len(text[:end].encode()), end)


def _expected(text, key):
    text, ends = text or "", _ends(text or "")
    one, two, chance, order = (int(hashlib.sha256(key.encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    a, b = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    parts = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>"}
    form = "spm" if order % 100 < 80 else "psm"
    return len(ends) - 1, form, a, b - a, parts[form] + text[a:b]


def test_documents_match_and_read_back(spark, odd_texts):
    texts = [*odd_texts, *(f"text <M> {i} with a mark" for i in range(8)), *(f"  plain < S> {i} \n" for i in range(60)), "<P", "<"]
    docs = table(spark, texts)
    restored = infill.restored_text(F.col("output"), F.col("form")).alias("restored")
    got = {r["doc_id"]: r for r in infill.fill_in_middle(docs).select("*", restored).collect()}
    assert len(got) == len(texts)
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == _expected(text, f"42:{i}")
        assert got[i]["restored"] == (text or "")


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    rows = infill.fill_in_middle(docs).collect()
    assert len(rows) == 3
    assert len({r["output"] for r in rows if r["doc_id"] == 3}) == 1
    assert infill.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
