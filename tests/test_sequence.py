"""The distributed previous-row lookup against a plain ordered scan."""

from __future__ import annotations

import random

from tremor.operators.sequence import previous_row


def test_previous_row_matches_ordered_scan(spark):
    rnd = random.Random(5)
    rows = [(k, i * 7 + rnd.randrange(3), f"v{rnd.randrange(4)}") for k in (1, 2) for i in range(200)]
    rows += [(3, 5, "only")]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v string")
    got = {(r.k, r.o): (r.prev_o, r.prev_v) for r in previous_row(df, ["k"], "o", ["v"], range_size=50).collect()}
    want = {}
    for k in (1, 2, 3):
        seq = sorted((o, v) for kk, o, v in rows if kk == k)
        prev = (None, None)
        for o, v in seq:
            want[(k, o)] = prev
            prev = (o, v)
    assert got == want
