"""Every query with a DuckDB statement returns the same rows as that statement."""

import math
import os

import pytest
from compare import compare, duckdb_rows

from coverledger import queries, queries_sql

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(queries_sql)
    if name.endswith("_SQL") and hasattr(queries, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    ok, msg = compare(getattr(queries, name)(spark, data_dir), data_dir, getattr(queries_sql, name.upper() + "_SQL"))
    assert ok, msg


def test_approximate_distinct_within_two_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.month: (r.payments, r.paying_policies) for r in queries.approx_paying_policies_by_month(spark, data_dir).collect()}
    cols, rows = duckdb_rows(
        data_dir,
        queries_sql._q("SELECT strftime(payment_date, '%Y-%m') AS month, count(*) AS n, count(DISTINCT policy_id) AS d "
                       "FROM stg_payments GROUP BY 1"),
    )
    exact = {m: (n, d) for m, n, d in rows}
    assert set(got) == set(exact)
    for month, (n, d) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - d) <= 0.02 * d


def test_approximate_quantiles_within_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.line_of_business: r for r in queries.premium_quantiles_by_line(spark, data_dir).collect()}
    cols, rows = duckdb_rows(
        data_dir, queries_sql._q("SELECT line_of_business, list(CAST(net_written_premium AS DOUBLE) ORDER BY net_written_premium) FROM f_policy_metrics GROUP BY 1")
    )
    for line, values in rows:
        n = len(values)
        assert got[line].policies == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            est = getattr(got[line], field)
            assert (est == exact) if exact == 0 else abs(est - exact) <= 0.01 * abs(exact)


def test_both_cleaning_paths_agree_on_odd_rows(spark, data_root):
    from coverledger.plans import cleaning as C
    from coverledger.plans.audit import audit_inputs
    from coverledger.sources.inputs import load_inputs

    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    raw = load_inputs(spark, data_dir)
    by_aggregation = C.clean_tables(raw)
    by_audit = C.clean_tables(raw, audit_inputs(raw))
    for t in raw:
        a, b = by_aggregation[t], by_audit[t]
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
