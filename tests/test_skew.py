"""A policy holding a third of all payments: joins are split, groups combine map-side, results stay whole."""

from decimal import Decimal

import pytest
from helpers import POLICY, table
from pyspark.sql import functions as F

from coverledger.plans import cleaning as C
from coverledger.plans import models as M

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_policy_is_split_and_counted_whole(skew_session):
    spark = skew_session
    n = 3000
    # Made-up payments: every third row pays the hot policy P0, the rest spread over 500 policies.
    rows = [(f"T{i}", "P0" if i % 3 == 0 else f"P{1 + i % 500}", "2024-02-01", 1.0, "card") for i in range(n)]
    policies = table(spark, "policies", [(f"P{i}",) + POLICY[1:] for i in range(501)])
    payments = table(spark, "payments", rows, block_rows=64)
    kept = C.drop_orphans(C.first_rows(payments, "payment_id"), C.first_rows(policies, "policy_id"))
    collected = M.collected_per_policy(M.stg_payments(kept))
    got = {r.policy_id: r.collected_premium_total for r in collected.collect()}
    assert got["P0"] == Decimal(n // 3) and sum(got.values()) == Decimal(n)
    kept.collect()
    final = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in final
    assert kept.where(F.col("policy_id") == "P0").count() == n // 3


def test_hot_agent_is_split_in_the_mart(skew_session):
    from coverledger.plans.cleaning import clean_tables
    from coverledger.plans.models import build_models

    spark = skew_session
    # Made-up book: one agent sells a third of 3000 policies.
    pols = [(f"P{i}",) + POLICY[1:7] + ("A0" if i % 3 == 0 else f"A{1 + i % 200}",) for i in range(3000)]
    agents = [(f"A{i}", f"Agent {i}", 800.0) for i in range(201)]
    raw = {"policies": table(spark, "policies", pols), "endorsements": table(spark, "endorsements", []),
           "payments": table(spark, "payments", []), "agents": table(spark, "agents", agents)}
    mart = build_models(clean_tables(raw))["f_policy_metrics"]
    rows = mart.collect()
    assert len(rows) == 3000 and sum(1 for r in rows if r.agent_name == "Agent 0") == 1000
    assert "SortMergeJoin(skew=true)" in mart._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("ask", ["flag", "constraint"])
def test_hot_policy_is_split_where_rows_are_only_marked(skew_session, ask):
    from coverledger.operators.membership import with_parent_flag
    from coverledger.plans.quality import constraint_relationships

    spark = skew_session
    # Made-up payments: every third row names the hot policy P0, every tenth one no policy at all.
    rows = [(f"T{i}", "none" if i % 10 == 1 else "P0" if i % 3 == 0 else f"P{1 + i % 500}", "2024-02-01", 1.0, "card") for i in range(3000)]
    policies = C.first_rows(table(spark, "policies", [(f"P{i}",) + POLICY[1:] for i in range(501)]), "policy_id")
    payments = table(spark, "payments", rows, block_rows=64)
    if ask == "flag":
        found = with_parent_flag(payments, "policy_id", policies, "policy_id", "known")
        assert sum(not r["known"] for r in found.collect()) == 300
    else:
        found = constraint_relationships(M.stg_payments(payments), "policy_id", M.stg_policies(policies), "policy_id")
        assert len(found.collect()) == 300
    assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()


def test_first_copies_need_no_window(spark):
    raw = {t: table(spark, t, []) for t in ("policies", "endorsements", "payments", "agents")}
    assert "Window" not in C.single_step(raw, "dedup")._jdf.queryExecution().optimizedPlan().toString()


def test_children_are_marked_and_numbered_without_sorting_them_all(skew_session):
    from coverledger.plans.audit import audit_table

    spark = skew_session
    # Made-up payments: every third row names the hot policy P0, every tenth one no policy; the last 30 ids come twice.
    rows = [(f"T{i % 2970}", "none" if i % 10 == 1 else "P0" if i % 3 == 0 else f"P{1 + i % 500}", "2024-02-01", 1.0, "card") for i in range(3000)]
    policies = table(spark, "policies", [(f"P{i}",) + POLICY[1:] for i in range(501)])
    audited = audit_table("payments", table(spark, "payments", rows, block_rows=64), policies)
    reasons = [r["_reason"] for r in audited.collect()]
    assert (reasons.count("duplicate"), reasons.count("orphan"), reasons.count(None)) == (30, 297, 2673)
    final = audited._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ShuffledHashJoin(skew=true)" in final
    assert not any("SortMergeJoin" in line and ("LeftSemi" in line or "_has_policy" in line) for line in final.splitlines())
