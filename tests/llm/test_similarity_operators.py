"""Near copies, near vectors, shared passages, quality and mixing against brute force or made-up cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverledger.llm import forest, groups, mixing, near, passages, quality
from coverledger.llm.token_counts import token_count
from coverledger.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, node string"


def spread(links, n):
    """The smallest number that each of n reaches by links."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (500, 501), (7, 7)], "a long, b long")
    got = dict(tuple(r) for r in groups.components(edges).collect())
    assert got == {**{i: 0 for i in chain}, 500: 500, 501: 500}


def test_near_copies_equal_brute_force(spark):
    rng, texts = np.random.default_rng(5), [None, "", "one two", "One  two", "one two three"]
    for _ in range(12):
        words = rng.integers(0, 500, rng.integers(20, 300)).astype(str)
        for edits in range(rng.integers(1, 12)):
            copy = words.copy()
            copy[rng.integers(0, len(words), edits)] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(len(sets))
             if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = spread(links, len(texts))
    want = {(i, root[i], sum(a == i for a, _ in links), root[i] == i) for i in range(len(texts))}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {tuple(r) for r in near.near_duplicates(docs).collect()} == want
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_across_tiles_are_counted_once(spark):
    rows = [(0, i, 1, [1.0, 0.0]) for i in range(25)]
    members = spark.createDataFrame(rows, "group long, node long, weight long, payload array<double>")
    got = groups.links_in_groups(members, forest._linked(0.9), tile=4).groupBy("node").agg(F.sum("links")).collect()
    assert {r[1] for r in got} == {24} and len(got) == 25


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(size=16) * 0.1).tolist() for c in centres for _ in range(10)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0], vectors[0], [3 * x for x in vectors[0]]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array([v if v and len(v) == 16 and v[0] is not None else [0.0] * 16 for v in vectors + odd])
    unit = np.nan_to_num(unit / np.maximum(np.linalg.norm(np.nan_to_num(unit), axis=1, keepdims=True), 1e-9))
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = spread(np.argwhere(linked).tolist(), len(unit))
    got = {r["vec_id"]: r for r in forest.near_vectors(rows, leaf_rows=50).collect()}
    found = sum(r["n_links"] for r in got.values())
    assert len(got) == len(unit) and 0.95 * linked.sum() <= found <= linked.sum()
    assert np.mean([got[i]["component_id"] == root[i] for i in range(len(unit))]) > 0.95
    assert all(got[len(vectors) + i]["n_links"] == 0 for i in range(6))
    assert forest.near_vectors(rows.limit(0)).count() == 0


def test_deeper_trees_hold_no_more_copies_of_a_vector():
    vectors = forest.unit(np.random.default_rng(1).normal(size=(8000, 32)))
    for depth in (3, 9):
        for tree in forest.grow_trees(vectors, depth, 3, 0.4, 0):
            row, leaf = forest.leaves(vectors, tree)
            assert set(row.tolist()) == set(range(8000)) and 1.3 < len(row) / 8000 < 1.5
            assert np.bincount(leaf).max() < 2 * len(row) / 2**depth


def test_shared_passages(spark):
    rng = np.random.default_rng(4)
    fresh = lambda n: rng.integers(0, 10**6, n).astype(str).tolist()
    passage = fresh(70)
    fuzzy = passage[:30] + ["changed"] + passage[31:45] + passage[46:]
    texts = [fresh(100) + passage + fresh(20), fresh(40), fresh(10) + fuzzy + fresh(300), passage[:30] + fresh(90), fresh(5)]
    rows = [(i, " ".join(t), None, None) for i, t in enumerate(texts)] + [(8, None, None, None), (None, " ".join(passage), None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = passages.shared_passages(docs).collect()
    assert [tuple(r)[:6] for r in got] == [(2, 10, 79, 0, 100, 170)]
    assert 0.95 < got[0]["similarity"] < 1
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_all_passages_of_a_pair_are_found(spark):
    rng = np.random.default_rng(7)
    fresh = lambda n: rng.integers(0, 10**6, n).astype(str).tolist()
    head, body, tail, foot = fresh(200), fresh(300), fresh(60), fresh(60)
    texts = [head + fresh(60) + body + fresh(90) + tail + fresh(38) + foot, head + fresh(60) + body + fresh(90) + tail + fresh(38) + foot]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], SCHEMA)
    got = passages.shared_passages(docs).collect()
    assert sorted((r["start"], r["end"]) for r in got) == [(0, 200), (260, 560), (650, 710), (748, 808)]


def test_passages_of_frequent_lines_and_second_copies_are_found(spark):
    rng = np.random.default_rng(8)
    fresh = lambda n: rng.integers(0, 10**6, n).astype(str).tolist()
    lines, copied = [fresh(15) for _ in range(4)], fresh(70)
    texts = [fresh(40) + line + fresh(40) for line in lines]
    texts += [fresh(30) + sum(lines, []) + fresh(30), fresh(50) + sum(lines, []) + fresh(9)]
    texts += [copied + fresh(20), copied + fresh(200) + copied, ["x"] * 52 + fresh(60), fresh(60) + ["x"] * 50 + fresh(9)]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], SCHEMA)
    got = passages.shared_passages(docs).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(5, 50, 110, 4), (7, 0, 70, 6), (7, 270, 340, 6), (9, 60, 110, 8)]


def test_changed_passage_of_lines_that_first_occur_elsewhere(spark):
    rng = np.random.default_rng(11)
    fresh = lambda n: rng.integers(0, 10**6, n).astype(str).tolist()
    lines = [fresh(48) for _ in range(8)]
    passage = sum(lines, [])
    changed = [word if i % 48 != 20 else "changed" for i, word in enumerate(passage)]
    texts = [fresh(30) + line + fresh(30) for line in lines] + [fresh(20) + passage + fresh(20), fresh(70) + changed + fresh(5)]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], SCHEMA)
    got = [r for r in passages.shared_passages(docs).collect() if (r["doc_id"], r["source_id"]) == (9, 8)]
    covered = {i for r in got for i in range(r["start"], r["end"])}
    assert len(covered & set(range(70, 454))) >= 0.9 * 384 and len(covered) <= 384


def test_chain_prefers_close_matches_in_order():
    assert passages.chains([0, 5, 5, 9], [10, 3, 15, 19]) == [[0, 2, 3], [1]]


def test_quality_tells_prose_from_noise(spark):
    rng = np.random.default_rng(6)
    words = ["lorem", "ipsum", "dolor", "amet", "sit", "elit", "magna"]
    prose = [" ".join(rng.choice(words, 80)) for _ in range(300)]
    noise = ["".join(chr(c) for c in rng.integers(33, 126, 300)) for _ in range(30)]
    rows = [(i, t, "la", None) for i, t in enumerate(prose + noise)]
    rows += [(900, None, "la", None), (901, "", None, None), (902, "%%%%", "xx", None), (None, prose[0], "la", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("_good", F.lit("clash"))
    trusted = docs.where("doc_id < 150")
    got = quality.judge(docs, trusted, quantile=1.0).collect()
    good = {r["doc_id"] for r in got if r["_good"]}
    assert len(got) == len(rows)
    assert not good & set(range(300, 330)) and len(good & set(range(150, 300))) >= 140
    assert {900, 901, 902, None} <= good
    assert quality.judge(docs.limit(0), trusted.limit(0)).count() == 0


def test_rare_language_keeps_its_limit_beside_a_large_one(spark):
    rng = np.random.default_rng(9)
    prose = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "amet"], 80)) for _ in range(40)]
    noise = ["".join(chr(c) for c in rng.integers(33, 126, 300)) for _ in range(10)]
    rare = spark.createDataFrame([(-1 - i, t, "la", None) for i, t in enumerate(prose + noise)], SCHEMA)
    large = spark.range(2_000_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("en").alias("lang"), F.lit(None).cast("string").alias("node"))
    docs = large.union(rare)
    got = quality.judge(docs, docs.where("doc_id >= -40"), quantile=1.0).where("lang = 'la' and doc_id < -40").collect()
    assert len(got) == 10 and not any(r["_good"] for r in got)


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 100.0)], "d string, s string, capacity double")
    share = lambda budget: {(r["d"], r["s"]): round(r["budget"], 6) for r in mixing.budgets(leaves, ["d", "s"], [{}, {}], budget).collect()}
    assert share(100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    assert share(210) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}


@pytest.mark.parametrize("budget_share,epochs", [(0.5, 1), (1.0, 3), (1.0, 1)])
def test_mix_meets_its_budget(spark, budget_share, epochs):
    rows = [(i, "w" * (1 + i % 9), "en" if i % 4 else None, "s" + str(i % 3)) for i in range(3000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("last", "whole", "level0", "place", "size", "doc", "_uses"):
        docs = docs.withColumn(name, F.lit("clash"))
    got = mixing.mix(docs, [F.col("lang"), F.col("node")], [{"en": 1.0}, {}], F.length("text"), budget_share, epochs).collect()
    total = sum(len(r[1]) for r in rows[:-1])
    used = sum(len(r["text"] or "") * r["_uses"] for r in got)
    assert budget_share * total - 1 <= used <= budget_share * total + 9 * 7
    assert max(r["_uses"] for r in got) <= epochs and len({r["doc_id"] for r in got}) == len(got)
    assert got[0]["last"] == got[0]["level0"] == "clash"
    assert mixing.mix(docs.limit(0), [F.col("lang")], [{}], F.length("text")).count() == 0


def test_mix_spends_tokens_and_not_words(spark):
    """A text without spaces costs what it holds."""
    rows = [(i, "数据" * 300 if i % 2 else "word " * 600, "zh" if i % 2 else "en", None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    path = tokenizer_file("byte_bpe_50k.json")
    size = {r[0]: len(Tokenizer.from_file(path).encode(r[1], add_special_tokens=False)) for r in rows}
    got = mixing.mix(docs, [F.col("lang")], [{}], token_count(F.col("text"), path), 0.4).collect()
    for lang in ("zh", "en"):
        spent = sum(size[r["doc_id"]] for r in got if r["lang"] == lang)
        assert 0 <= spent - 0.2 * sum(size.values()) <= max(size.values())
