import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverledger.operators.identity import with_occurrence
from coverledger.operators.membership import with_parent_flag
from coverledger.plans.cleaning import first_rows
from coverledger.sources.inputs import with_order


def _brute_force(keys):
    seen, out = {}, []
    for k in keys:
        seen[k] = seen.get(k, 0) + 1
        out.append(seen[k])
    return out


def test_occurrence_matches_brute_force_with_hot_and_null_keys(spark):
    rng = random.Random(7)
    # One hot key holds about a third of the rows; NULL keys count as one value.
    keys = [rng.choice(["hot"] * 10 + ["a", "b", "c", None] + [f"k{i}" for i in range(20)]) for _ in range(300)]
    pdf = pd.DataFrame({"k": keys, "pos": range(len(keys))})
    for block_rows in (1, 7, 64, 1 << 20):
        df = with_order(spark.createDataFrame(pdf, "k string, pos long"), "pos", block_rows=block_rows)
        got = {r.pos: r.occurrence for r in with_occurrence(df, "k").collect()}
        assert [got[i] for i in range(len(keys))] == _brute_force(keys)


def test_occurrence_orders_files_then_positions(spark):
    rows = [("x", "f2", 0), ("x", "f1", 5), ("x", "f1", 1), ("y", "f1", 0)]
    df = spark.createDataFrame(rows, "k string, _src_file string, _src_pos long").withColumn(
        "_src_block", F.lit(0).cast("long")
    )
    got = {(r._src_file, r._src_pos): r.occurrence for r in with_occurrence(df, "k").collect()}
    assert got == {("f1", 1): 1, ("f1", 5): 2, ("f2", 0): 3, ("f1", 0): 1}


def test_parent_flag_null_matches_only_null_parent(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",)], "c string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",)], "p string")
    flags = {r.c: r.ok for r in with_parent_flag(child, "c", parent, "p", "ok").collect()}
    assert flags == {"a": True, None: False, "z": False}
    parent_with_null = spark.createDataFrame([("a",), (None,)], "p string")
    flags = {r.c: r.ok for r in with_parent_flag(child, "c", parent_with_null, "p", "ok").collect()}
    assert flags == {"a": True, None: True, "z": False}
    assert with_parent_flag(child, "c", parent, "p", "ok").count() == 3


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.sampled_from(["a", "b", "c", "", None]), min_size=1, max_size=40),
    block_rows=st.integers(min_value=1, max_value=8),
)
def test_first_rows_and_occurrence_match_brute_force(spark, keys, block_rows):
    pdf = pd.DataFrame({"k": keys, "v": range(len(keys)), "pos": range(len(keys))})
    df = with_order(spark.createDataFrame(pdf, "k string, v long, pos long"), "pos", block_rows=block_rows)
    first = {}
    for k, v in zip(keys, range(len(keys))):
        first.setdefault(k, v)
    got = {r.k: r.v for r in first_rows(df.drop("pos"), "k").collect()}
    assert got == first
    occ = {r.pos: r.occurrence for r in with_occurrence(df, "k").collect()}
    assert [occ[i] for i in range(len(keys))] == _brute_force(keys)


def test_rows_carry_a_short_text_for_their_file(spark, tmp_path):
    from coverledger.schemas import AGENTS
    from coverledger.sources.inputs import read_parquet_input

    names = ["part-00000-aaaa.parquet", "part-00001-aaaa.parquet", "part-00001-b.parquet", "part-00010-aaaa.parquet"]
    for i, name in enumerate(names):
        spark.createDataFrame([(f"A{i}", name, 1.0)], "agent_id string, agent_name string, commission_rate_bps double").coalesce(1).write.parquet(str(tmp_path / "made" / str(i)))
        (tmp_path / "agents.parquet").mkdir(exist_ok=True)
        next((tmp_path / "made" / str(i)).glob("*.parquet")).rename(tmp_path / "agents.parquet" / name)
    rows = read_parquet_input(spark, str(tmp_path / "agents.parquet"), AGENTS).orderBy("_src_file").collect()
    assert [r.agent_name for r in rows] == names
    assert [r._src_file for r in rows] == ["part-00000-a", "part-00001-a", "part-00001-b", "part-00010-a"]


def test_only_later_copies_are_joined_back(spark):
    from helpers import table

    # Made-up agents: one id twice.
    df = with_occurrence(table(spark, "agents", [("A1", "Ann", 1.0), ("A2", "Bob", 1.0), ("A1", "Ann", 2.0)]), "agent_id")
    assert sorted((r.agent_id, r.commission_rate_bps, r.occurrence) for r in df.collect()) == [("A1", 1.0, 1), ("A1", 2.0, 2), ("A2", 1.0, 1)]
    assert "xxhash64" in df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_not_sorted_to_receive_their_numbers(spark):
    from helpers import table

    # Made-up agents: one id twice.
    df = with_occurrence(table(spark, "agents", [("A1", "Ann", 1.0), ("A1", "Ann", 2.0)]), "agent_id")
    joins = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
    assert sorted(r.occurrence for r in df.collect()) == [1, 2]
