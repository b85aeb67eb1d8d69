"""The language model against plain Python on made-up texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverledger.llm import quality


def plain_model(texts, order=4):
    """Interpolated modified Kneser-Ney over bytes: the probability of a byte after a context."""
    counts = {order: Counter()}
    for text in texts:
        data = b"\n" * (order - 1) + text.encode()
        counts[order].update(data[i : i + order] for i in range(len(data) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    discounts, totals, rests = {}, defaultdict(int), defaultdict(float)
    for k, grams in counts.items():
        c = [sum(n == i for n in grams.values()) for i in (1, 2, 3, 4)]
        y = c[0] / max(c[0] + 2 * c[1], 1)
        discounts[k] = [max(i + 1 - (i + 2) * y * c[i + 1] / c[i], 0.05) if c[i] and c[i + 1] else 0.5 for i in range(3)]
        for gram, n in grams.items():
            totals[k, gram[:-1]] += n
            rests[k, gram[:-1]] += discounts[k][min(n, 3) - 1]

    def chance(gram):
        k = len(gram)
        if k == 0:
            return 1 / 256
        context = (k, gram[:-1])
        if not totals[context]:
            return chance(gram[1:])
        n = counts[k][gram]
        share = n - discounts[k][min(n, 3) - 1] if n else 0
        return (share + rests[context] * chance(gram[1:])) / totals[context]

    return chance


@pytest.mark.parametrize("shard_keys", [quality.SHARD_KEYS, 700])
def test_costs_equal_a_plain_model(spark, monkeypatch, shard_keys):
    monkeypatch.setattr(quality, "SHARD_KEYS", shard_keys)
    rng = np.random.default_rng(2)
    words = ["lorem", "ipsum", "dolor", "été", "sit", "elit,", "magna\n"]
    known = [" ".join(rng.choice(words, 30)) for _ in range(20)]
    others = [*known[:3], "lorem dolor", "%%%", "x", "", None, "мир lorem", " ".join(rng.choice(words[::-1], 90))]
    texts = spark.createDataFrame([("la", t) for t in known] + [("en", "other text")], "lang string, text string")
    docs = spark.createDataFrame([(i, "la", t) for i, t in enumerate(others)], "doc_id long, lang string, text string")
    got = {r["doc_id"]: r["_cost"] for r in quality.score(docs, quality.train(texts)).collect()}
    # Discounts are those of the language, so the other language must not change them.
    chance = plain_model(known)
    for i, text in enumerate(others):
        data = b"\n\n\n" + (text or "").encode()
        assert got[i] == pytest.approx(-sum(math.log(chance(data[j : j + 4])) for j in range(len(data) - 3)), rel=1e-9, abs=1e-9)


def test_language_without_trusted_text_passes(spark):
    docs = spark.createDataFrame([(i, "la" if i < 30 else "xx", "lorem ipsum") for i in range(40)], "doc_id long, lang string, text string")
    got = quality.judge(docs, docs.where("doc_id < 20")).where(F.col("lang") == "xx").collect()
    assert len(got) == 10 and all(r["_good"] and r["_perplexity"] is None for r in got)


@pytest.mark.parametrize("most_bits", [quality.MOST_BITS, 50])
def test_trusted_texts_are_found_without_shuffling_texts(spark, monkeypatch, most_bits):
    plans, store = {}, quality.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(quality, "stored", watched)
    monkeypatch.setattr(quality, "MOST_BITS", most_bits)
    monkeypatch.setattr(quality, "BITS_PER_ID", 8)
    texts = spark.createDataFrame([(i if i % 9 else None, "la", f"lorem {i}") for i in [*range(-300, 300), 5, 5]], "id long, lang string, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(-300, 900, 5), 5, None]], "id int")
    got = quality.having_ids(texts, ids)
    assert sorted(r["text"] for r in got.collect()) == sorted(r["text"] for r in texts.join(ids, "id", "left_semi").collect())
    assert "BroadcastHashJoin" in plans["trusted-texts"] and "SortMergeJoin" not in plans["trusted-texts"]
    assert quality.having_ids(texts, ids.limit(0)).count() == 0
