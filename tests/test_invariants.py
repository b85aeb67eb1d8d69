"""Invariants across queries: totals agree, and results do not depend on the partition count."""

import os

from pyspark.sql import functions as F

from coverledger import queries
from coverledger.plans import reports as R


def test_totals_agree(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = queries.models(spark, d)
    mart = m["f_policy_metrics"]
    assert mart.count() == m["stg_policies"].count()
    assert mart.select("policy_id").distinct().count() == mart.count()
    kpis = R.portfolio_kpis(mart).first()
    assert R.collected_by_line(mart).agg(F.sum("collected_premium_total")).first()[0] == kpis.total_collected
    assert R.monthly_premium_trend(mart).agg(F.sum("net_written_premium")).first()[0] == kpis.total_net_written_premium
    assert R.agent_premium_totals(mart).agg(F.sum("net_written_premium")).first()[0] == kpis.total_net_written_premium
    rec = R.cash_totals_reconciliation(m["stg_payments"], m["policy_cash_collections"], mart).first()
    assert rec.staged_total == rec.daily_total and rec.unmatched_total >= 0
    assert rec.mart_total == kpis.total_collected


def test_results_do_not_depend_on_partition_count(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                rows(queries.top_agents_ranked(spark, d)),
                rows(queries.dq_summary(spark, d)),
                rows(queries.clean_rejects_quarantine(spark, d)),
                rows(queries.f_policy_metrics(spark, d)),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
