"""Exact positions without a single-task sort, against a brute-force count."""

from __future__ import annotations

import random

from storepulse.operators.ordinal import with_ordinal


def test_positions_across_buckets_and_partitions(spark):
    rng = random.Random(7)
    keys = rng.sample(range(0, 5000), 700)
    rows = [("a" if i % 3 else "b", k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "part string, k bigint").repartition(5)
    out = with_ordinal(df, "k", "pos", ("part",), bucket_width=16).collect()
    expected = {}
    for part in ("a", "b"):
        for pos, k in enumerate(sorted(k for p, k in rows if p == part)):
            expected[(part, k)] = pos
    assert {(r.part, r.k): r.pos for r in out} == expected
    assert len(out) == len(rows)
