"""What queries store, and from what they build it."""

import pytest
from helpers import AGENT, POLICY, table

from coverledger import queries as Q
from coverledger.schemas import ORDER_COLUMNS
from coverledger.sources.tables import TableStore


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """A small book's folder, and the tables that a query stores, by name."""
    for name, rows in {"policies": [POLICY], "endorsements": [], "agents": [AGENT],
                       "payments": [("T1", "P1", "2024-02-01", 1.0, "card")] * 2}.items():
        table(spark, name, rows).drop(*ORDER_COLUMNS).write.parquet(str(tmp_path / f"{name}.parquet"))
    frames, write = {}, TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df, *a, **k: write(self, name, frames.setdefault(name, df), *a, **k))
    return str(tmp_path), frames


def test_stored_models_are_built_from_stored_ones(spark, written):
    folder, frames = written
    counts = {r.table_name: r.row_count for r in Q.warehouse_roundtrip(spark, folder).collect()}
    assert counts["stg_payments"] == counts["policy_cash_collections"] == counts["f_policy_metrics"] == 1
    for name in ("policy_premium_transactions", "policy_cash_collections", "f_policy_metrics"):
        assert not [f for f in frames[name].inputFiles() if folder in f]


def test_report_beside_the_failure_detail_numbers_no_rows(spark, written):
    folder, frames = written
    found = Q.dq_failure_detail(spark, folder, as_of="2025-01-01").collect()
    assert [(r.check, r.key_value, r.occurrence) for r in found] == [("Unique payment_id", "T1", 2)]
    assert "Window" not in frames["quality_report"]._jdf.queryExecution().optimizedPlan().toString()
