"""Plan properties: no Python in the hot path, no cross products, filters reach the scan."""

import os

import pytest

from coverledger import queries
from coverledger.plans import reports as R
from coverledger.sources.tables import TableStore, replace_tables

LAZY = ["top_agents_ranked", "f_policy_metrics", "dq_summary", "clean_rejects_quarantine", "clean_dedup",
        "cash_totals_reconciliation", "commission_by_agent", "filtered_portfolio_kpis", "unpaid_policies",
        "premium_quantiles_by_line", "dq_foreign_key", "constraint_relationships"]


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in LAZY if n != "clean_rejects_quarantine"])
def test_no_python_and_no_cross_product(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_rank_filter_trims_before_single_partition(spark, data_root):
    plan = _plan(queries.top_agents_ranked(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_stored_mart_scan(spark, data_root, tmp_path):
    mart = queries.mart(spark, os.path.join(data_root, "sf0.01"))
    store = TableStore(spark, str(tmp_path / "w"))
    replace_tables(store, {"f_policy_metrics": mart})
    stored = store.read("f_policy_metrics")
    df = R.policy_detail(R.filtered_mart(stored, "2022-01-01", "2023-12-31", None, "ACTIVE", "CP"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "EqualTo(status,ACTIVE)" in plan and "inception_date" in plan
    assert "ReadSchema: struct<policy_id:string,line_of_business:string,insured_name:string" in plan
    assert "agent_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_headline_figures_read_only_what_they_sum(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(queries.portfolio_kpis(spark, os.path.join(data_root, "sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = plan.split("ReadSchema:")[1:]
    assert len(scans) == 3 and "agents.parquet" not in plan
    assert not any("insured_name" in scan.split("\n")[0] for scan in scans)
    # One shuffle each to find first rows, and one for each of the two child tables by policy.
    assert plan.count("Exchange hashpartitioning") == 5
