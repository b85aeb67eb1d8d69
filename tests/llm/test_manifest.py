"""The manifest against a plain Python tree. All documents are made up, the tampered ones too."""

import hashlib

import pytest
from pyspark.sql import functions as F

from coverledger.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top of a tree and each node's siblings, level by level as (left, right)."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = at // 16 * 16
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
            place[i] = at // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in sources[s]]) for s in names}
    root, upper = climb([trees[s][0] for s in names])
    return [
        (row[0], leaf(row), trees[s][0], root, [*path, *above])
        for s, above in zip(names, upper) for row, path in zip(sources[s], trees[s][1])
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("_rank", F.lit("clash"))


def found(table):
    return [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in table.collect()]


# Lone leaves, whole and broken runs, and a source of more than one block.
@pytest.mark.parametrize("sizes", [[1], [1, 16, 17, 257, 0, 2], [4097, 1], [3] * 18])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(1000 * k + i, ["é", "a", None, "", "B", "b"][k] if k < 6 else f"s{k}", f"text {i}" if i % 5 else None) for k, n in enumerate(sizes) for i in range(n)]
    got = found(manifest.build_manifest(documents(spark, rows), COLUMNS))
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a", "x"), (None, "a", ""), (3, "a", "y"), (3, "a", "y"), (3, "a", None), (1, None, "Z" * 100_000)]
    got = found(manifest.build_manifest(documents(spark, rows), COLUMNS))
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert manifest.build_manifest(documents(spark, rows).limit(0), COLUMNS).count() == 0


def test_changed_copies_fail(spark):
    rows = [(i, f"s{i % 3}", f"Text {i}") for i in range(400)]
    copy = documents(spark, rows).withColumn("copy", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.build_manifest(copy, COLUMNS, received={"text": "copy"}).collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == set(range(0, 400, 7))
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_proof_digest_joins_all_siblings(spark):
    got = spark.range(1).select(manifest.proof_digest(F.expr("array(struct('a' as left, 'b' as right), struct('' as left, 'c' as right))")))
    assert got.first()[0] == sha("abc")
