"""The plans that run at scale: with broadcasting off every join is a sort-merge join."""

import os

import pytest
from compare import compare

from coverledger import queries, queries_sql

NAMES = ["f_policy_metrics", "dq_summary", "clean_rejects_quarantine", "commission_by_agent",
         "unpaid_policies", "constraint_relationships", "dq_foreign_key"]


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_sort_merge_plans_match_statement(no_broadcast, data_root, name):
    d = os.path.join(data_root, "sf0.01")
    df = getattr(queries, name)(no_broadcast, d)
    ok, msg = compare(df, d, getattr(queries_sql, name.upper() + "_SQL"))
    assert ok, msg
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    if name != "clean_rejects_quarantine":
        assert "SortMergeJoin" in plan
