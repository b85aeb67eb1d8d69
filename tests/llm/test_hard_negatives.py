"""Hard negatives against brute force over made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverledger.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, is_anchor, positives=5, negatives=10, window=(30, 90)):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, v, label) in enumerate(rows):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other == label) for b, (j, w, other) in enumerate(rows) if b != a)
        for minus, j, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and window[0] * -minus <= 100 * -s[0] <= window[1] * -minus][:negatives]
            out += [(i, j, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fits, 1)]
    return sorted(out)


def made_vectors(n=900, width=12, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    labels = rng.integers(0, 6, n)
    vectors = (centres[labels] + rng.normal(size=(n, width))) / width**0.5
    vectors[::7] = vectors[0]  # many equal vectors under different labels
    return [(i, [float(np.float32(x)) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]


@pytest.mark.parametrize("block_rows", [(50, 120), hn.BLOCK_ROWS])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    odd = [(2000, None, 1), (2010, [0.5] * 12, None), (None, [0.5] * 12, 1), (2020, [math.nan] * 12, 1), (2030, [math.inf] * 12, 1),
           (2040, [None, 1.0], 1), (2050, [], 2), (2060, [3.0], 2), (2070, [0.0] * 12, 3), (2080, [1.0] * 12, 77)]
    rows = made_vectors() + odd
    table = spark.createDataFrame(rows, SCHEMA).withColumn("block", F.lit("clash"))
    got = hn.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, lambda i: i % 10 == 0)


def test_small_pages_change_nothing():
    rng = np.random.default_rng(1)
    points = rng.integers(-9, 9, (300, 4)).astype(float)
    pages = hn.tiles(points, 16)
    assert max(map(len, pages)) <= 16 and sorted(np.concatenate(pages)) == list(range(300))


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2), (5, [1.0], 9)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hn.mine_hard_negatives(table, F.col("vec_id") == 1).collect()]
    assert sorted(got) == [(1, 1, 1, 2, 65536, 32768)] * 2 + [(1, 1, 2, 2, 65536, 32768)] * 2
    assert hn.mine_hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0
