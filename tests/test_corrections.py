"""Later copies as corrections, and the quality report by cause, on made-up rows."""

from helpers import AGENT, inputs

from coverledger.plans.audit import flag_inputs
from coverledger.plans.quality import quality_report, report_by_cause


def policy(pid, premium=100.0, start="2024-01-01", end="2025-01-01", agent="A1"):
    return (pid, "Acme", start, end, "CP", premium, "active", agent)


def test_causes_add_up_to_the_report(spark):
    raw = inputs(
        spark,
        policies=[policy("P1", -1.0, None, "1899-12-31"), policy("P1", 1.0, "9999-12-31", "2090-01-01", None), policy("P2", 1.0, "2024-01-01", "2023-01-01", "A9")],
        payments=[("T1", None, "", 1.0, None), ("T2", "P9", "2024-01-01", -1.0, None)], agents=[AGENT],
    )
    rows = report_by_cause(raw, "2025-01-01").collect()
    failed = {(r["dataset"], r["check"], r["cause"]): r["failed_rows"] for r in rows if r["failed_rows"]}
    assert failed == {
        ("policies", "Unique policy_id", "repeated"): 1, ("policies", "Non-negative written_premium", "negative"): 1,
        ("policies", "Valid inception_date", "missing"): 1, ("policies", "Valid inception_date", "unparseable"): 1,
        ("policies", "Valid expiration_date", "too_old"): 1, ("policies", "Valid expiration_date", "too_far_ahead"): 1,
        ("policies", "Date logic inception_date<expiration_date", "reversed"): 1,
        ("policies", "Referential integrity agent_id->agent_id", "missing"): 1, ("policies", "Referential integrity agent_id->agent_id", "unknown"): 1,
        ("payments", "Referential integrity policy_id->policy_id", "missing"): 1, ("payments", "Referential integrity policy_id->policy_id", "unknown"): 1,
        ("payments", "Valid payment_date", "unparseable"): 1, ("payments", "Non-negative amount", "negative"): 1,
    }
    sums = {}
    for r in rows:
        sums[r["dataset"], r["check"]] = sums.get((r["dataset"], r["check"]), 0) + r["failed_rows"]
    report = quality_report(flag_inputs(raw), "2025-01-01").collect()
    assert sums == {(r["dataset"], r["check"]): r["failed_rows"] for r in report} and len(rows) == 3 + 6 + 2 + 16 + 1
