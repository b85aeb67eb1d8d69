"""The edge rules of checks, cleaning, models and reports on small built inputs."""

from decimal import Decimal

from helpers import AGENT, POLICY, inputs, table
from pyspark.sql import functions as F

from coverledger.plans import cleaning as C
from coverledger.plans import quality as Q
from coverledger.plans import reports as R
from coverledger.plans.audit import audit_inputs
from coverledger.plans.models import build_models


def policy(pid, **kw):
    row = dict(zip(
        ["policy_id", "insured_name", "inception_date", "expiration_date", "line_of_business",
         "written_premium", "status", "agent_id"], POLICY))
    row["policy_id"] = pid
    row.update(kw)
    return tuple(row.values())


def payment(tid, pid, amount=10.0, date="2024-02-01", method="card"):
    return (tid, pid, date, amount, method)


def endorsement(eid, pid, kind="increase", delta=10.0, date="2024-02-01"):
    return (eid, pid, date, kind, delta)


def mart_of(raw):
    return build_models(C.clean_tables(raw))["f_policy_metrics"]


def test_null_keys_count_as_one_value(spark):
    rows = [policy(k) for k in ("a", "a", "a", None, None)]
    raw = {"policies": table(spark, "policies", rows)}
    assert Q.check_unique(raw["policies"], "policy_id", "policies").first().failed_rows == 3
    kept = C.single_step({**inputs(spark), "policies": raw["policies"]}, "dedup").where("dataset = 'policies'")
    assert sorted(r.key_value or "" for r in kept.collect()) == ["", "a"]
    assert [tuple(r) for r in Q.constraint_unique(raw["policies"], "policy_id", "policies").collect()] == [("policies", "a", 3)]
    assert Q.constraint_not_null_count(raw["policies"], "policy_id", "policies").first().failing_rows == 2


def test_null_child_is_orphan_unless_a_parent_is_null(spark):
    pays = [payment("T1", None)]
    raw = inputs(spark, payments=pays)
    fk = Q.check_foreign_key(raw["payments"], raw["policies"], "policy_id", "policy_id", "payments")
    assert fk.first().failed_rows == 1
    raw2 = inputs(spark, policies=[POLICY, policy(None)], payments=pays)
    fk2 = Q.check_foreign_key(raw2["payments"], raw2["policies"], "policy_id", "policy_id", "payments")
    assert fk2.first().failed_rows == 0
    stg = build_models(C.clean_tables(raw2))
    rel = Q.constraint_relationships(stg["stg_payments"], "policy_id", stg["stg_policies"], "policy_id")
    assert rel.count() == 0


def test_negative_reported_null_dropped_zero_kept(spark):
    pays = [payment("T1", "P1", -1.0), payment("T2", "P1", 0.0), payment("T3", "P1", None)]
    raw = inputs(spark, payments=pays)
    assert Q.check_non_negative(raw["payments"], "amount", "payments").first().failed_rows == 1
    kept = C.clean_tables(raw)["payments"]
    assert [r.payment_id for r in kept.collect()] == ["T2"]


def test_valid_dates_report_and_cleaning(spark):
    dates = ["1899-12-31", "1900-01-01", "2035-01-01", "2035-01-02", "9999-12-31", None]
    pays = [payment(f"T{i}", "P1", date=d) for i, d in enumerate(dates)]
    raw = inputs(spark, payments=pays)
    check = Q.check_valid_dates(raw["payments"], "payment_date", "payments", "2025-01-01").first()
    assert check.failed_rows == 4
    kept = C.clean_tables(raw)["payments"]
    assert sorted(r.payment_date for r in kept.collect()) == ["1899-12-31", "1900-01-01", "2035-01-01", "2035-01-02"]


def test_equal_dates_dropped_not_reported(spark):
    rows = [policy("P1", expiration_date="2024-01-01"), policy("P2", inception_date="2024-06-01", expiration_date="2024-01-01")]
    raw = inputs(spark, policies=rows)
    assert Q.check_date_logic(raw["policies"], "inception_date", "expiration_date", "policies").first().failed_rows == 1
    assert C.clean_tables(raw)["policies"].count() == 0


def test_invalid_first_copy_loses_the_key(spark):
    raw = inputs(spark, policies=[policy("P1", written_premium=-5.0), policy("P1")])
    assert C.clean_tables(raw)["policies"].count() == 0


def test_payment_of_policy_dropped_later_stays_staged(spark):
    raw = inputs(spark, policies=[policy("P1", written_premium=-5.0)], payments=[payment("T1", "P1")])
    m = build_models(C.clean_tables(raw))
    assert m["stg_payments"].count() == 1
    assert m["policy_cash_collections"].count() == 1
    assert m["f_policy_metrics"].count() == 0
    rel = Q.constraint_relationships(m["stg_payments"], "policy_id", m["stg_policies"], "policy_id")
    assert [r.payment_id for r in rel.collect()] == ["T1"]


def test_unknown_agent_kept_with_null_name(spark):
    raw = inputs(spark, policies=[policy("P1", agent_id="A9")])
    mart = mart_of(raw)
    assert [(r.agent_id, r.agent_name) for r in mart.collect()] == [("A9", None)]
    assert R.agent_premium_totals(mart).count() == 1
    assert R.top_agents_by_name(mart).count() == 0


def test_unknown_type_counts_in_total_only(spark):
    raw = inputs(spark, endorsements=[endorsement("E1", "P1", "audit", 50.0)])
    ppt = build_models(C.clean_tables(raw))["policy_premium_transactions"].first()
    assert ppt.endorsement_delta_total == Decimal("50.00")
    assert [ppt.endorsement_delta_cancel, ppt.endorsement_delta_increase, ppt.endorsement_delta_decrease,
            ppt.endorsement_delta_reinstate] == [Decimal("0.00")] * 4
    assert len(build_models(C.clean_tables(raw))["policy_premium_transactions"].columns) == 13


def test_cancelled_policy_has_negative_net_and_zero_rate(spark):
    raw = inputs(spark, policies=[policy("P1", status="cancelled", written_premium=100.0)],
                 endorsements=[endorsement("E1", "P1", "cancel", -150.0)])
    mart = mart_of(raw)
    row = mart.first()
    assert row.net_written_premium == Decimal("-50.00") and row.collected_premium_total == Decimal("0.00")
    assert R.portfolio_kpis(mart).first().collection_rate == 0.0


def test_cancel_and_reinstate_test_sums(spark):
    ends = [endorsement("E1", "P1", "cancel", -10.0), endorsement("E2", "P1", "cancel", 10.0),
            endorsement("E3", "P1", "reinstate", 5.0)]
    ppt = build_models(C.clean_tables(inputs(spark, endorsements=ends)))["policy_premium_transactions"]
    assert R.cancelled_and_reinstated(ppt).count() == 0


def test_rank_keeps_ties(spark):
    totals = [9, 8, 7, 6, 5, 5, 4]
    pols = [policy(f"P{i}", agent_id=f"A{i}", written_premium=float(v)) for i, v in enumerate(totals)]
    agents = [(f"A{i}", f"Agent {i}", 800.0) for i in range(len(totals))]
    ranked = R.top_agents_ranked(mart_of(inputs(spark, policies=pols, agents=agents)))
    assert sorted(r.top_n for r in ranked.collect()) == [1, 2, 3, 4, 5, 5]


def test_namesakes_apart_by_id_merged_by_name(spark):
    pols = [policy("P1", agent_id="A1"), policy("P2", agent_id="A2")]
    agents = [("A1", "Sam", 800.0), ("A2", "Sam", 900.0)]
    mart = mart_of(inputs(spark, policies=pols, agents=agents))
    assert R.agent_premium_totals(mart).count() == 2
    assert [tuple(r) for r in R.top_agents_by_name(mart).collect()] == [("Sam", Decimal("200.00"))]


def test_top_names_cut_ties_by_name(spark):
    pols = [policy(f"P{i}", agent_id=f"A{i:02d}") for i in range(11)]
    agents = [(f"A{i:02d}", f"Agent {i:02d}", 800.0) for i in range(11)]
    top = R.top_agents_by_name(mart_of(inputs(spark, policies=pols, agents=agents)))
    assert [r.agent_name for r in top.collect()] == [f"Agent {i:02d}" for i in range(10)]


def test_empty_mart_gives_zero_kpis_and_empty_reports(spark):
    mart = mart_of(inputs(spark, policies=[policy("P1", written_premium=None)]))
    assert mart.count() == 0
    k = R.portfolio_kpis(mart).first()
    assert (k.total_policies, k.total_net_written_premium, k.total_collected, k.collection_rate) == (0, Decimal("0.00"), Decimal("0.00"), 0.0)
    assert R.monthly_premium_trend(mart).count() == 0
    assert R.status_distribution(mart).count() == 0
    b = R.inception_date_bounds(mart).first()
    assert (b.min_date, b.max_date) == (None, None)


def test_filters_exact_and_anded(spark):
    pols = [policy("P1", status="active"), policy("P2", status=" active"), policy("P3", status=None),
            policy("P4", line_of_business="gl")]
    mart = mart_of(inputs(spark, policies=pols))
    assert {r.policy_id for r in R.filter_dimensions(mart, status="ACTIVE").collect()} == {"P1", "P4"}
    assert {r.policy_id for r in R.filter_dimensions(mart, status="ACTIVE", line_of_business="GL").collect()} == {"P4"}
    assert R.filter_dimensions(mart).count() == 4
    assert R.filter_inception_range(mart, "2024-01-01", None).count() == 4
    assert R.filter_inception_range(mart, "2024-01-02", "2030-01-01").count() == 0
    assert R.filter_inception_range(mart, "2024-01-01", "2024-01-01").count() == 4
    assert R.policy_detail(mart).columns[0] == "policy_id" and len(R.policy_detail(mart).columns) == 9


def test_two_payments_same_day_one_row(spark):
    raw = inputs(spark, payments=[payment("T1", "P1", 10.0), payment("T2", "P1", 5.5)])
    daily = build_models(C.clean_tables(raw))["policy_cash_collections"].collect()
    assert [(r.policy_id, r.total_amount) for r in daily] == [("P1", Decimal("15.50"))]


def test_report_without_amount_column_has_twelve_rows(spark):
    raw = inputs(spark, payments=[payment("T1", "P1")])
    raw["payments"] = raw["payments"].drop("amount")
    report = Q.quality_report(audit_inputs(raw), "2025-01-01").collect()
    assert [r.seq for r in report] == list(range(1, 13))
    assert "Non-negative amount" not in {r.check for r in report}


def test_cleaning_partitions_every_row(spark):
    pols = [policy("P1"), policy("P1"), policy("P2", written_premium=None), policy("P3", inception_date="x")]
    pays = [payment("T1", "P1"), payment("T1", "P1"), payment("T2", "P9"), payment("T3", "P2", -1.0)]
    raw = inputs(spark, policies=pols, payments=pays, agents=[AGENT, AGENT])
    aud = audit_inputs(raw)
    kept = sum(df.count() for df in C.clean_tables(raw, aud).values())
    rejected = C.rejected_rows(aud)
    assert kept + rejected.count() == len(pols) + len(pays) + 2
    reasons = {(r.dataset, r.key_value, r.occurrence): r.reason for r in rejected.collect()}
    assert reasons == {
        ("policies", "P1", 2): "duplicate", ("policies", "P2", 1): "negative_or_null",
        ("policies", "P3", 1): "invalid_date", ("payments", "T1", 2): "duplicate",
        ("payments", "T2", 1): "orphan", ("payments", "T3", 1): "negative_or_null",
        ("agents", "A1", 2): "duplicate",
    }
    steps = {(r.dataset, r.step): (r.rows_in, r.rows_out) for r in C.step_counts(aud).collect()}
    assert steps[("policies", "dedup")] == (4, 3) and steps[("policies", "date_order")] == (1, 1)
    assert steps[("payments", "orphans")] == (3, 2) and steps[("agents", "dedup")] == (2, 1)


def test_failure_detail_counts_equal_report(spark):
    pols = [policy("P1"), policy("P1"), policy("P2", expiration_date="2023-01-01", agent_id="A7")]
    pays = [payment("T1", "P1", -3.0, date="bad"), payment("T1", "P1")]
    aud = audit_inputs(inputs(spark, policies=pols, payments=pays))
    report = {(r.dataset, r.check): r.failed_rows for r in Q.quality_report(aud, "2025-01-01").collect()}
    keys = {"policies": "policy_id", "endorsements": "endorsement_id", "payments": "payment_id"}
    detail = Q.failure_detail(aud, keys, "2025-01-01").groupBy("dataset", "check").count().collect()
    assert {(r.dataset, r.check): r["count"] for r in detail} == {k: v for k, v in report.items() if v}
    assert report[("policies", "Date logic inception_date<expiration_date")] == 1


def test_commission_only_known_agents(spark):
    pols = [policy("P1", agent_id="A1"), policy("P2", agent_id="A9")]
    m = build_models(C.clean_tables(inputs(spark, policies=pols, agents=[("A1", "Ann", 915.6)])))
    rows = R.commission_by_agent(m["f_policy_metrics"], m["stg_agents"]).collect()
    assert [(r.agent_id, r.commission_rate) for r in rows] == [("A1", 0.09156)]
    assert abs(rows[0].commission_estimate - 100 * 0.09156) < 1e-9
    assert m["stg_agents"].first().commission_rate_bps == 916


def test_unpaid_and_outstanding(spark):
    pols = [policy("P1"), policy("P2"), policy("P3")]
    pays = [payment("T1", "P1", 0.0), payment("T2", "P2", 150.0)]
    m = build_models(C.clean_tables(inputs(spark, policies=pols, payments=pays)))
    assert {r.policy_id for r in R.unpaid_policies(m["f_policy_metrics"], m["stg_payments"]).collect()} == {"P3"}
    out = {r.policy_id: r.outstanding for r in R.outstanding_premium_by_policy(m["f_policy_metrics"]).collect()}
    assert out == {"P1": Decimal("100.00"), "P3": Decimal("100.00")}
    rec = R.cash_totals_reconciliation(m["stg_payments"], m["policy_cash_collections"], m["f_policy_metrics"]).first()
    assert rec.staged_total == rec.daily_total == rec.mart_total == Decimal("150.00") and rec.unmatched_total == 0


def test_filter_options_sorted_without_nulls(spark):
    pols = [policy("P1", status="b"), policy("P2", status=None), policy("P3", status="a")]
    opts = R.filter_options(mart_of(inputs(spark, policies=pols))).where(F.col("dimension") == "status")
    assert [r.value for r in opts.collect()] == ["A", "B"]
