"""DuckDB statements of what the queries in ``coverledger.queries`` return.

Each constant is one SELECT over the four uncleaned inputs registered as views named
``policies``, ``endorsements``, ``payments`` and ``agents``. They restate every rule directly
(file order from ``row_number() OVER ()`` of each view, a per-key window for occurrence, CASE
chains for the reasons) so tests can compare the Spark plans against an independent statement.
The as-of day of the date checks is ``current_date``, as in the queries' default.
"""

from __future__ import annotations


def _pd(col: str) -> str:
    """Strict yyyy-MM-dd parse inside the parse window, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_cast({col} AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' "
        f"THEN try_cast({col} AS DATE) END)"
    )


def _bad_date(parsed: str) -> str:
    return (
        f"({parsed} IS NULL OR {parsed} < DATE '1900-01-01' "
        f"OR {parsed} > CAST(current_date + INTERVAL 10 YEAR AS DATE))"
    )


def _money_bad(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}) OR {col} < 0)"


def _has_policy(alias: str) -> str:
    return f"EXISTS (SELECT 1 FROM policies pk WHERE pk.policy_id IS NOT DISTINCT FROM {alias}.policy_id)"


BASE = f"""
p_num AS (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY _pos) AS occ
  FROM (SELECT *, row_number() OVER () AS _pos FROM policies)
),
e_num AS (
  SELECT *, row_number() OVER (PARTITION BY endorsement_id ORDER BY _pos) AS occ
  FROM (SELECT *, row_number() OVER () AS _pos FROM endorsements)
),
pay_num AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _pos) AS occ
  FROM (SELECT *, row_number() OVER () AS _pos FROM payments)
),
a_num AS (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY _pos) AS occ
  FROM (SELECT *, row_number() OVER () AS _pos FROM agents)
),
p_aud AS (
  SELECT *,
    CASE WHEN occ > 1 THEN 'duplicate'
         WHEN {_money_bad('written_premium')} THEN 'negative_or_null'
         WHEN inception_date IS NULL OR expiration_date IS NULL THEN 'missing_date'
         WHEN d_inc IS NULL OR d_exp IS NULL THEN 'invalid_date'
         WHEN NOT (d_inc < d_exp) THEN 'date_order' END AS reason
  FROM (SELECT *, {_pd('inception_date')} AS d_inc, {_pd('expiration_date')} AS d_exp,
          EXISTS (SELECT 1 FROM agents ak WHERE ak.agent_id IS NOT DISTINCT FROM p.agent_id) AS agent_known
        FROM p_num p)
),
e_aud AS (
  SELECT *,
    CASE WHEN occ > 1 THEN 'duplicate'
         WHEN NOT has_policy THEN 'orphan'
         WHEN effective_date IS NULL THEN 'missing_date'
         WHEN d_eff IS NULL THEN 'invalid_date' END AS reason
  FROM (SELECT *, {_pd('effective_date')} AS d_eff, {_has_policy('e')} AS has_policy FROM e_num e)
),
pay_aud AS (
  SELECT *,
    CASE WHEN occ > 1 THEN 'duplicate'
         WHEN NOT has_policy THEN 'orphan'
         WHEN {_money_bad('amount')} THEN 'negative_or_null'
         WHEN payment_date IS NULL THEN 'missing_date'
         WHEN d_pay IS NULL THEN 'invalid_date' END AS reason
  FROM (SELECT *, {_pd('payment_date')} AS d_pay, {_has_policy('y')} AS has_policy FROM pay_num y)
),
a_aud AS (
  SELECT *, CASE WHEN occ > 1 THEN 'duplicate' END AS reason FROM a_num
),
stg_policies AS (
  SELECT policy_id, insured_name, d_inc AS inception_date, d_exp AS expiration_date,
         upper(line_of_business) AS line_of_business,
         CAST(round(written_premium, 2) AS DECIMAL(18,2)) AS written_premium,
         upper(status) AS status, agent_id
  FROM p_aud WHERE reason IS NULL
),
stg_endorsements AS (
  SELECT endorsement_id, policy_id, CAST(round(premium_delta, 2) AS DECIMAL(12,2)) AS premium_delta,
         d_eff AS effective_date, upper(transaction_type) AS transaction_type
  FROM e_aud WHERE reason IS NULL
),
stg_payments AS (
  SELECT payment_id, policy_id, d_pay AS payment_date,
         CAST(round(amount, 2) AS DECIMAL(12,2)) AS amount,
         CASE WHEN lower(payment_method) IN ('card', 'credit card', 'credit_card', 'cc') THEN 'CARD'
              WHEN lower(payment_method) IN ('ach', 'ach transfer', 'bank_transfer') THEN 'ACH'
              WHEN lower(payment_method) IN ('check', 'cheque', 'chk') THEN 'CHECK'
              ELSE upper(payment_method) END AS payment_method
  FROM pay_aud WHERE reason IS NULL
),
stg_agents AS (
  SELECT agent_id, agent_name, CAST(round(commission_rate_bps) AS INTEGER) AS commission_rate_bps,
         CAST(commission_rate_bps AS DOUBLE) / 10000.0 AS commission_rate
  FROM a_aud WHERE reason IS NULL
),
endorsement_deltas AS (
  SELECT policy_id,
    CAST(sum(CASE WHEN transaction_type = 'CANCEL' THEN premium_delta END) AS DECIMAL(38,2)) AS endorsement_delta_cancel,
    CAST(sum(CASE WHEN transaction_type = 'INCREASE' THEN premium_delta END) AS DECIMAL(38,2)) AS endorsement_delta_increase,
    CAST(sum(CASE WHEN transaction_type = 'DECREASE' THEN premium_delta END) AS DECIMAL(38,2)) AS endorsement_delta_decrease,
    CAST(sum(CASE WHEN transaction_type = 'REINSTATE' THEN premium_delta END) AS DECIMAL(38,2)) AS endorsement_delta_reinstate,
    CAST(sum(premium_delta) AS DECIMAL(38,2)) AS endorsement_delta_total
  FROM stg_endorsements GROUP BY policy_id
),
policy_premium_transactions AS (
  SELECT p.policy_id, p.line_of_business, p.insured_name, p.inception_date, p.expiration_date, p.status,
    CAST(coalesce(p.written_premium, 0) AS DECIMAL(18,2)) AS written_premium_base,
    CAST(coalesce(e.endorsement_delta_cancel, 0) AS DECIMAL(38,2)) AS endorsement_delta_cancel,
    CAST(coalesce(e.endorsement_delta_increase, 0) AS DECIMAL(38,2)) AS endorsement_delta_increase,
    CAST(coalesce(e.endorsement_delta_total, 0) AS DECIMAL(38,2)) AS endorsement_delta_total,
    CAST(coalesce(e.endorsement_delta_decrease, 0) AS DECIMAL(38,2)) AS endorsement_delta_decrease,
    CAST(coalesce(e.endorsement_delta_reinstate, 0) AS DECIMAL(38,2)) AS endorsement_delta_reinstate,
    p.agent_id
  FROM stg_policies p LEFT JOIN endorsement_deltas e ON p.policy_id = e.policy_id
),
collected_per_policy AS (
  SELECT policy_id, CAST(sum(amount) AS DECIMAL(38,2)) AS collected_premium_total
  FROM stg_payments GROUP BY policy_id
),
policy_cash_collections AS (
  SELECT policy_id, payment_date, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
  FROM stg_payments GROUP BY policy_id, payment_date
),
f_policy_metrics AS (
  SELECT t.policy_id, t.line_of_business, t.insured_name, t.inception_date, t.expiration_date, t.status,
    t.written_premium_base, t.endorsement_delta_total,
    CAST(coalesce(t.written_premium_base, 0) + coalesce(t.endorsement_delta_total, 0) AS DECIMAL(38,2)) AS net_written_premium,
    CAST(coalesce(c.collected_premium_total, 0) AS DECIMAL(38,2)) AS collected_premium_total,
    t.agent_id, a.agent_name
  FROM policy_premium_transactions t
  LEFT JOIN stg_agents a ON t.agent_id = a.agent_id
  LEFT JOIN collected_per_policy c ON t.policy_id = c.policy_id
)
"""


def _q(body: str) -> str:
    return "WITH " + BASE.strip() + "\n" + body.strip()


def _ident(aud: str, dataset: str, key: str, where: str) -> str:
    return f"SELECT '{dataset}' AS dataset, CAST({key} AS VARCHAR) AS key_value, CAST(occ AS BIGINT) AS occurrence FROM {aud} WHERE {where}"


CLEAN_DEDUP_SQL = _q(" UNION ALL ".join([
    _ident("p_aud", "policies", "policy_id", "occ = 1"),
    _ident("e_aud", "endorsements", "endorsement_id", "occ = 1"),
    _ident("pay_aud", "payments", "payment_id", "occ = 1"),
    _ident("a_aud", "agents", "agent_id", "occ = 1"),
]))

CLEAN_ORPHANS_SQL = _q(" UNION ALL ".join([
    _ident("e_aud", "endorsements", "endorsement_id", "has_policy"),
    _ident("pay_aud", "payments", "payment_id", "has_policy"),
]))

CLEAN_NON_NEGATIVE_SQL = _q(" UNION ALL ".join([
    _ident("p_aud", "policies", "policy_id", f"NOT {_money_bad('written_premium')}"),
    _ident("pay_aud", "payments", "payment_id", f"NOT {_money_bad('amount')}"),
]))

CLEAN_MISSING_DATES_SQL = _q(" UNION ALL ".join([
    _ident("p_aud", "policies", "policy_id", "inception_date IS NOT NULL AND expiration_date IS NOT NULL"),
    _ident("e_aud", "endorsements", "endorsement_id", "effective_date IS NOT NULL"),
    _ident("pay_aud", "payments", "payment_id", "payment_date IS NOT NULL"),
]))

CLEAN_INVALID_DATES_SQL = _q(" UNION ALL ".join([
    _ident("p_aud", "policies", "policy_id", "d_inc IS NOT NULL AND d_exp IS NOT NULL"),
    _ident("e_aud", "endorsements", "endorsement_id", "d_eff IS NOT NULL"),
    _ident("pay_aud", "payments", "payment_id", "d_pay IS NOT NULL"),
]))

CLEAN_DATE_ORDER_SQL = _q(_ident("p_aud", "policies", "policy_id", "d_inc < d_exp"))

CLEAN_RAW_LAYER_SQL = _q(" UNION ALL ".join([
    _ident("p_aud", "policies", "policy_id", "reason IS NULL"),
    _ident("e_aud", "endorsements", "endorsement_id", "reason IS NULL"),
    _ident("pay_aud", "payments", "payment_id", "reason IS NULL"),
    _ident("a_aud", "agents", "agent_id", "reason IS NULL"),
]))

CLEAN_REJECTS_QUARANTINE_SQL = _q(" UNION ALL ".join([
    f"SELECT '{ds}' AS dataset, CAST({k} AS VARCHAR) AS key_value, CAST(occ AS BIGINT) AS occurrence, reason FROM {a} WHERE reason IS NOT NULL"
    for a, ds, k in (("p_aud", "policies", "policy_id"), ("e_aud", "endorsements", "endorsement_id"),
                     ("pay_aud", "payments", "payment_id"), ("a_aud", "agents", "agent_id"))
]))


def _steps(aud: str, dataset: str, steps: list[tuple[str, str]]) -> str:
    parts = []
    for i, (step, _reason) in enumerate(steps, 1):
        before = [f"'{r}'" for _, r in steps[: i - 1]]
        through = [f"'{r}'" for _, r in steps[:i]]
        removed_before = f"count(*) FILTER (WHERE reason IN ({', '.join(before)}))" if before else "0"
        removed_through = f"count(*) FILTER (WHERE reason IN ({', '.join(through)}))"
        parts.append(
            f"SELECT '{dataset}' AS dataset, CAST({i} AS INTEGER) AS step_no, '{step}' AS step, "
            f"CAST(count(*) - {removed_before} AS BIGINT) AS rows_in, "
            f"CAST(count(*) - {removed_through} AS BIGINT) AS rows_out FROM {aud}"
        )
    return " UNION ALL ".join(parts)


CLEAN_STEP_COUNTS_SQL = _q(" UNION ALL ".join([
    _steps("p_aud", "policies", [("dedup", "duplicate"), ("non_negative", "negative_or_null"),
                                 ("missing_dates", "missing_date"), ("invalid_dates", "invalid_date"),
                                 ("date_order", "date_order")]),
    _steps("e_aud", "endorsements", [("dedup", "duplicate"), ("orphans", "orphan"),
                                     ("missing_dates", "missing_date"), ("invalid_dates", "invalid_date")]),
    _steps("pay_aud", "payments", [("dedup", "duplicate"), ("orphans", "orphan"),
                                   ("non_negative", "negative_or_null"), ("missing_dates", "missing_date"),
                                   ("invalid_dates", "invalid_date")]),
    _steps("a_aud", "agents", [("dedup", "duplicate")]),
]))

STG_POLICIES_SQL = _q("SELECT * FROM stg_policies")
STG_ENDORSEMENTS_SQL = _q("SELECT * FROM stg_endorsements")
STG_PAYMENTS_SQL = _q("SELECT * FROM stg_payments")
STG_AGENTS_SQL = _q("SELECT * FROM stg_agents")
ENDORSEMENT_DELTAS_SQL = _q("SELECT * FROM endorsement_deltas")
POLICY_PREMIUM_TRANSACTIONS_SQL = _q("SELECT * FROM policy_premium_transactions")
COLLECTED_PER_POLICY_SQL = _q("SELECT * FROM collected_per_policy")
POLICY_CASH_COLLECTIONS_SQL = _q("SELECT * FROM policy_cash_collections")
F_POLICY_METRICS_SQL = _q("SELECT * FROM f_policy_metrics")


def _check(seq: int | None, dataset: str, label: str, failed: str, source: str) -> str:
    head = f"CAST({seq} AS INTEGER) AS seq, " if seq is not None else ""
    return (
        f"SELECT {head}'{dataset}' AS dataset, '{label}' AS \"check\", "
        f"CAST({failed} AS BIGINT) AS failed_rows, CAST(count(*) AS BIGINT) AS total_rows FROM {source}"
    )


_CHECKS = [
    ("policies", "Unique policy_id", "count(*) FILTER (WHERE occ > 1)", "p_aud"),
    ("endorsements", "Unique endorsement_id", "count(*) FILTER (WHERE occ > 1)", "e_aud"),
    ("payments", "Unique payment_id", "count(*) FILTER (WHERE occ > 1)", "pay_aud"),
    ("endorsements", "Referential integrity policy_id->policy_id", "count(*) FILTER (WHERE NOT has_policy)", "e_aud"),
    ("payments", "Referential integrity policy_id->policy_id", "count(*) FILTER (WHERE NOT has_policy)", "pay_aud"),
    ("policies", "Referential integrity agent_id->agent_id", "count(*) FILTER (WHERE NOT agent_known)", "p_aud"),
    ("policies", "Non-negative written_premium", "count(*) FILTER (WHERE written_premium < 0)", "p_aud"),
    ("payments", "Non-negative amount", "count(*) FILTER (WHERE amount < 0)", "pay_aud"),
    ("policies", "Valid inception_date", f"count(*) FILTER (WHERE {_bad_date('d_inc')})", "p_aud"),
    ("policies", "Valid expiration_date", f"count(*) FILTER (WHERE {_bad_date('d_exp')})", "p_aud"),
    ("policies", "Date logic inception_date<expiration_date", "count(*) FILTER (WHERE d_exp < d_inc)", "p_aud"),
    ("endorsements", "Valid effective_date", f"count(*) FILTER (WHERE {_bad_date('d_eff')})", "e_aud"),
    ("payments", "Valid payment_date", f"count(*) FILTER (WHERE {_bad_date('d_pay')})", "pay_aud"),
]

DQ_SUMMARY_SQL = _q(" UNION ALL ".join(_check(i, *c) for i, c in enumerate(_CHECKS, 1)) + " ORDER BY seq")
DQ_UNIQUE_SQL = _q(" UNION ALL ".join(_check(None, *c) for c in _CHECKS[0:3]))
DQ_FOREIGN_KEY_SQL = _q(" UNION ALL ".join(_check(None, *c) for c in _CHECKS[3:6]))
DQ_NON_NEGATIVE_SQL = _q(" UNION ALL ".join(_check(None, *c) for c in _CHECKS[6:8]))
DQ_VALID_DATES_SQL = _q(" UNION ALL ".join(_check(None, *_CHECKS[i]) for i in (8, 9, 11, 12)))
DQ_DATE_LOGIC_SQL = _q(_check(None, *_CHECKS[10]))



def _causes(src: str, dataset: str, label: str, causes: dict[str, str]) -> list[str]:
    return [
        f"SELECT '{dataset}' AS dataset, '{label}' AS \"check\", '{cause}' AS cause, count(*) FILTER (WHERE {where}) AS failed_rows, count(*) AS total_rows FROM {src}"
        for cause, where in causes.items()
    ]


def _date_causes(src: str, dataset: str, column: str, day: str) -> list[str]:
    return _causes(src, dataset, f"Valid {column}", {
        "missing": f"{column} IS NULL", "unparseable": f"{column} IS NOT NULL AND {day} IS NULL", "too_old": f"{day} < DATE '1900-01-01'",
        "too_far_ahead": f"{day} > CAST(current_date + INTERVAL 10 YEAR AS DATE)",
    })


def _reference_causes(src: str, dataset: str, column: str, known: str) -> list[str]:
    return _causes(src, dataset, f"Referential integrity {column}->{column}", {
        "missing": f"{column} IS NULL AND NOT {known}", "unknown": f"{column} IS NOT NULL AND NOT {known}",
    })


QUALITY_REPORT_BY_CAUSE_SQL = _q(" UNION ALL ".join([
    *_causes("p_aud", "policies", "Unique policy_id", {"repeated": "occ > 1"}),
    *_causes("e_aud", "endorsements", "Unique endorsement_id", {"repeated": "occ > 1"}),
    *_causes("pay_aud", "payments", "Unique payment_id", {"repeated": "occ > 1"}),
    *_reference_causes("e_aud", "endorsements", "policy_id", "has_policy"),
    *_reference_causes("pay_aud", "payments", "policy_id", "has_policy"),
    *_reference_causes("p_aud", "policies", "agent_id", "agent_known"),
    *_causes("p_aud", "policies", "Non-negative written_premium", {"negative": "written_premium < 0"}),
    *_causes("pay_aud", "payments", "Non-negative amount", {"negative": "amount < 0"}),
    *_date_causes("p_aud", "policies", "inception_date", "d_inc"), *_date_causes("p_aud", "policies", "expiration_date", "d_exp"),
    *_causes("p_aud", "policies", "Date logic inception_date<expiration_date", {"reversed": "d_exp < d_inc"}),
    *_date_causes("e_aud", "endorsements", "effective_date", "d_eff"), *_date_causes("pay_aud", "payments", "payment_date", "d_pay"),
]))

_FAIL_KEYS = {"p_aud": "policy_id", "e_aud": "endorsement_id", "pay_aud": "payment_id"}

DQ_FAILURE_DETAIL_SQL = _q(" UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, '{label}' AS \"check\", CAST({_FAIL_KEYS[src]} AS VARCHAR) AS key_value, "
    f"CAST(occ AS BIGINT) AS occurrence FROM {src} WHERE "
    + failed.replace("count(*) FILTER (WHERE ", "(")
    for ds, label, failed, src in _CHECKS
))

CONSTRAINT_UNIQUE_SQL = _q(" UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for ds, t, k in (("policies", "policies", "policy_id"), ("endorsements", "endorsements", "endorsement_id"),
                     ("agents", "agents", "agent_id"))
))

CONSTRAINT_NOT_NULL_SQL = _q(" UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{k}' AS column_name, CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS failing_rows FROM {t}"
    for t, k in (("stg_policies", "policy_id"), ("stg_endorsements", "endorsement_id"), ("stg_agents", "agent_id"))
))

CONSTRAINT_RELATIONSHIPS_SQL = _q(
    "SELECT payment_id, policy_id FROM stg_payments y WHERE policy_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stg_policies p WHERE p.policy_id = y.policy_id)"
)

AGENT_PREMIUM_TOTALS_SQL = _q(
    "SELECT agent_id, agent_name, CAST(coalesce(sum(net_written_premium), 0) AS DECIMAL(38,2)) AS net_written_premium "
    "FROM f_policy_metrics GROUP BY agent_id, agent_name"
)

TOP_AGENTS_RANKED_SQL = _q(
    "SELECT agent_id, agent_name, net_written_premium, CAST(top_n AS BIGINT) AS top_n FROM ("
    " SELECT *, rank() OVER (ORDER BY net_written_premium DESC) AS top_n FROM ("
    "  SELECT agent_id, agent_name, CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium"
    "  FROM f_policy_metrics GROUP BY agent_id, agent_name)) WHERE top_n <= 5"
)

COLLECTED_BY_LINE_SQL = _q(
    "SELECT line_of_business, CAST(sum(collected_premium_total) AS DECIMAL(38,2)) AS collected_premium_total "
    "FROM f_policy_metrics GROUP BY line_of_business ORDER BY collected_premium_total DESC, line_of_business NULLS FIRST"
)

CANCELLED_AND_REINSTATED_SQL = _q(
    "SELECT policy_id, inception_date, expiration_date FROM policy_premium_transactions "
    "WHERE endorsement_delta_cancel <> 0 AND endorsement_delta_reinstate <> 0"
)


def _kpis(source: str) -> str:
    return (
        "SELECT total_policies, total_net_written_premium, total_collected, "
        "CASE WHEN total_net_written_premium > 0 THEN CAST(total_collected AS DOUBLE) / CAST(total_net_written_premium AS DOUBLE) * 100 ELSE 0.0 END AS collection_rate "
        "FROM (SELECT CAST(count(*) AS BIGINT) AS total_policies, "
        "CAST(coalesce(sum(net_written_premium), 0) AS DECIMAL(38,2)) AS total_net_written_premium, "
        f"CAST(coalesce(sum(collected_premium_total), 0) AS DECIMAL(38,2)) AS total_collected FROM {source})"
    )


def _trend(source: str) -> str:
    return (
        "SELECT strftime(inception_date, '%Y-%m') AS month, "
        "CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium "
        f"FROM {source} GROUP BY 1 ORDER BY 1 NULLS FIRST"
    )


def _status(source: str) -> str:
    return (
        "SELECT status, CAST(count(*) AS BIGINT) AS policy_count FROM "
        f"{source} WHERE status IS NOT NULL GROUP BY status ORDER BY policy_count DESC, status"
    )


def _top_names(source: str) -> str:
    return (
        "SELECT agent_name, CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium "
        f"FROM {source} WHERE agent_name IS NOT NULL GROUP BY agent_name "
        "ORDER BY net_written_premium DESC, agent_name LIMIT 10"
    )


_DETAIL = (
    "SELECT policy_id, insured_name, line_of_business, status, inception_date, expiration_date, "
    "net_written_premium, collected_premium_total, agent_name FROM f_policy_metrics"
)

PORTFOLIO_KPIS_SQL = _q(_kpis("f_policy_metrics"))
MONTHLY_PREMIUM_TREND_SQL = _q(_trend("f_policy_metrics"))
STATUS_DISTRIBUTION_SQL = _q(_status("f_policy_metrics"))
INCEPTION_DATE_BOUNDS_SQL = _q("SELECT min(inception_date) AS min_date, max(inception_date) AS max_date FROM f_policy_metrics")
FILTER_OPTIONS_SQL = _q(
    "SELECT DISTINCT * FROM (SELECT 'agent_name' AS dimension, agent_name AS value FROM f_policy_metrics "
    "UNION ALL SELECT 'status', status FROM f_policy_metrics "
    "UNION ALL SELECT 'line_of_business', line_of_business FROM f_policy_metrics) WHERE value IS NOT NULL "
    "ORDER BY dimension, value"
)
TOP_AGENTS_BY_NAME_SQL = _q(_top_names("f_policy_metrics"))
# Without parameters the filters keep the whole mart.
FILTER_INCEPTION_RANGE_SQL = _q("SELECT * FROM f_policy_metrics")
FILTER_DIMENSIONS_SQL = _q("SELECT * FROM f_policy_metrics")
POLICY_DETAIL_SQL = _q(_DETAIL)
POLICY_DETAIL_EXPORT_SQL = _q(_DETAIL)
FILTERED_PORTFOLIO_KPIS_SQL = _q(_kpis("f_policy_metrics"))
FILTERED_MONTHLY_TREND_SQL = _q(_trend("f_policy_metrics"))
FILTERED_STATUS_DISTRIBUTION_SQL = _q(_status("f_policy_metrics"))
FILTERED_TOP_AGENT_NAMES_SQL = _q(_top_names("f_policy_metrics"))


def _rate_by(keys: str) -> str:
    return (
        f"SELECT {keys}, net_written_premium, collected_premium_total, "
        "CASE WHEN net_written_premium > 0 THEN CAST(collected_premium_total AS DOUBLE) / CAST(net_written_premium AS DOUBLE) * 100 ELSE 0.0 END AS collection_rate "
        f"FROM (SELECT {keys}, CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium, "
        f"CAST(sum(collected_premium_total) AS DECIMAL(38,2)) AS collected_premium_total FROM f_policy_metrics GROUP BY {keys})"
    )


AGENT_COLLECTION_RATE_SQL = _q(_rate_by("agent_id, agent_name"))
COLLECTION_RATE_BY_LINE_SQL = _q(_rate_by("line_of_business"))

COMMISSION_BY_AGENT_SQL = _q(
    "SELECT m.agent_id, a.agent_name, m.net_written_premium, a.commission_rate, "
    "CAST(m.net_written_premium AS DOUBLE) * a.commission_rate AS commission_estimate "
    "FROM (SELECT agent_id, CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium "
    "      FROM f_policy_metrics WHERE agent_id IS NOT NULL GROUP BY agent_id) m "
    "JOIN stg_agents a ON a.agent_id = m.agent_id"
)

OUTSTANDING_PREMIUM_BY_POLICY_SQL = _q(
    "SELECT policy_id, agent_id, net_written_premium, collected_premium_total, "
    "CAST(net_written_premium - collected_premium_total AS DECIMAL(38,2)) AS outstanding "
    "FROM f_policy_metrics WHERE collected_premium_total < net_written_premium"
)

UNPAID_POLICIES_SQL = _q(
    "SELECT policy_id, agent_id, status, net_written_premium FROM f_policy_metrics m "
    "WHERE NOT EXISTS (SELECT 1 FROM stg_payments y WHERE y.policy_id = m.policy_id)"
)

CASH_BY_PAYMENT_METHOD_SQL = _q(
    "SELECT payment_method, CAST(count(*) AS BIGINT) AS payments, "
    "CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount FROM stg_payments GROUP BY payment_method"
)

MONTHLY_CASH_COLLECTIONS_SQL = _q(
    "SELECT strftime(payment_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount, "
    "CAST(count(DISTINCT policy_id) AS BIGINT) AS paying_policies FROM policy_cash_collections GROUP BY 1 ORDER BY 1"
)

ENDORSEMENT_ACTIVITY_BY_TYPE_SQL = _q(
    "SELECT transaction_type, CAST(count(*) AS BIGINT) AS endorsements, "
    "CAST(coalesce(sum(premium_delta), 0) AS DECIMAL(38,2)) AS premium_delta_total "
    "FROM stg_endorsements GROUP BY transaction_type"
)

CASH_TOTALS_RECONCILIATION_SQL = _q(
    "SELECT s, d, m, CAST(s - m AS DECIMAL(38,2)) AS unmatched_total FROM ("
    " SELECT (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM stg_payments) AS s,"
    "        (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) FROM policy_cash_collections) AS d,"
    "        (SELECT CAST(coalesce(sum(collected_premium_total), 0) AS DECIMAL(38,2)) FROM f_policy_metrics) AS m)"
).replace("SELECT s, d, m,", "SELECT s AS staged_total, d AS daily_total, m AS mart_total,")

FULL_REFRESH_SQL = _q(
    "SELECT 'quality_report' AS table_name, CAST(13 AS BIGINT) AS row_count "
    "UNION ALL SELECT 'raw_policies', CAST(count(*) AS BIGINT) FROM p_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'raw_endorsements', CAST(count(*) AS BIGINT) FROM e_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'raw_payments', CAST(count(*) AS BIGINT) FROM pay_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'raw_agents', CAST(count(*) AS BIGINT) FROM a_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'stg_policies', CAST(count(*) AS BIGINT) FROM stg_policies "
    "UNION ALL SELECT 'stg_endorsements', CAST(count(*) AS BIGINT) FROM stg_endorsements "
    "UNION ALL SELECT 'stg_payments', CAST(count(*) AS BIGINT) FROM stg_payments "
    "UNION ALL SELECT 'stg_agents', CAST(count(*) AS BIGINT) FROM stg_agents "
    "UNION ALL SELECT 'policy_premium_transactions', CAST(count(*) AS BIGINT) FROM policy_premium_transactions "
    "UNION ALL SELECT 'policy_cash_collections', CAST(count(*) AS BIGINT) FROM policy_cash_collections "
    "UNION ALL SELECT 'f_policy_metrics', CAST(count(*) AS BIGINT) FROM f_policy_metrics"
)

RAW_PARQUET_ROUNDTRIP_SQL = _q(
    "SELECT 'policies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM p_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'endorsements', CAST(count(*) AS BIGINT) FROM e_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT) FROM pay_aud WHERE reason IS NULL "
    "UNION ALL SELECT 'agents', CAST(count(*) AS BIGINT) FROM a_aud WHERE reason IS NULL"
)

WAREHOUSE_ROUNDTRIP_SQL = _q(
    "SELECT 'stg_policies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_policies "
    "UNION ALL SELECT 'stg_endorsements', CAST(count(*) AS BIGINT) FROM stg_endorsements "
    "UNION ALL SELECT 'stg_payments', CAST(count(*) AS BIGINT) FROM stg_payments "
    "UNION ALL SELECT 'stg_agents', CAST(count(*) AS BIGINT) FROM stg_agents "
    "UNION ALL SELECT 'policy_premium_transactions', CAST(count(*) AS BIGINT) FROM policy_premium_transactions "
    "UNION ALL SELECT 'policy_cash_collections', CAST(count(*) AS BIGINT) FROM policy_cash_collections "
    "UNION ALL SELECT 'f_policy_metrics', CAST(count(*) AS BIGINT) FROM f_policy_metrics"
)

POLICY_STATUS_BY_LINE_SQL = _q(
    "SELECT line_of_business, status, CAST(count(*) AS BIGINT) AS policies, "
    "CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium FROM f_policy_metrics GROUP BY 1, 2"
)

AGENT_POLICY_COUNTS_SQL = _q(
    "SELECT agent_id, CAST(count(*) AS BIGINT) AS policies, CAST(count(DISTINCT line_of_business) AS BIGINT) AS lines, "
    "CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS net_written_premium FROM f_policy_metrics GROUP BY agent_id"
)

PAYMENT_METHOD_BY_MONTH_SQL = _q(
    "SELECT strftime(payment_date, '%Y-%m') AS month, payment_method, CAST(count(*) AS BIGINT) AS payments, "
    "CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount FROM stg_payments GROUP BY 1, 2"
)

STATEMENT = """
bookings AS (
  SELECT policy_id, inception_date AS day, CAST(written_premium AS DECIMAL(38,2)) AS premium, CAST(0 AS DECIMAL(38,2)) AS cash FROM stg_policies
  UNION ALL SELECT policy_id, effective_date, coalesce(premium_delta, 0), 0 FROM stg_endorsements
  UNION ALL SELECT policy_id, payment_date, 0, amount FROM stg_payments
),
statement AS (
  SELECT policy_id, day AS booking_date, CAST(sum(premium) AS DECIMAL(38,2)) AS premium_booked, CAST(sum(cash) AS DECIMAL(38,2)) AS cash_received,
         CAST(sum(sum(premium - cash)) OVER (PARTITION BY policy_id ORDER BY day) AS DECIMAL(38,2)) AS balance
  FROM bookings SEMI JOIN stg_policies USING (policy_id) GROUP BY policy_id, day
)
"""


def _with_statement(body: str) -> str:
    return "WITH " + BASE.strip() + "," + STATEMENT + body


POLICY_ACCOUNT_STATEMENT_SQL = _with_statement("SELECT * FROM statement")

AGED_OPEN_PREMIUM_SQL = _with_statement("""
SELECT policy_id, booking_date, agent_id, premium_booked,
       CAST(least(premium_booked, charged - paid) AS DECIMAL(38,2)) AS amount_open, CAST(current_date - booking_date AS INTEGER) AS days_open
FROM (
  SELECT *, sum(greatest(premium_booked, 0)) OVER (PARTITION BY policy_id ORDER BY booking_date) AS charged,
         sum(cash_received - least(premium_booked, 0)) OVER (PARTITION BY policy_id) AS paid
  FROM statement WHERE booking_date <= current_date
) JOIN (SELECT policy_id, agent_id FROM stg_policies) USING (policy_id)
WHERE premium_booked > 0 AND charged > paid
""")

COLLECTION_TRIANGLE_SQL = _with_statement("""
, aged AS (
  SELECT date_trunc('month', p.inception_date) AS start, greatest(0, datediff('month', p.inception_date, s.booking_date)) AS age, premium_booked, cash_received
  FROM statement s JOIN stg_policies p USING (policy_id)
),
ages AS (SELECT start, unnest(range(0, max(age) + 1)) AS age_months FROM aged GROUP BY start)
SELECT strftime(start, '%Y-%m') AS inception_month, CAST(age_months AS INTEGER) AS age_months, premium_to_date, cash_to_date,
       CASE WHEN premium_to_date > 0 THEN CAST(cash_to_date AS DOUBLE) / CAST(premium_to_date AS DOUBLE) * 100 ELSE 0.0 END AS collection_rate
FROM (
  SELECT start, age_months, CAST(sum(premium_booked) AS DECIMAL(38,2)) AS premium_to_date, CAST(sum(cash_received) AS DECIMAL(38,2)) AS cash_to_date
  FROM ages JOIN aged USING (start) WHERE age <= age_months GROUP BY start, age_months
)
""")

# One row per policy and month of its term, which is what the query avoids.
EARNED_PREMIUM_BY_MONTH_SQL = _q("""
SELECT line_of_business, strftime(month, '%Y-%m') AS month, count(*) AS policies,
       sum(CAST(net_written_premium AS DOUBLE) * datediff('day', greatest(month, inception_date), least(month + INTERVAL 1 MONTH, expiration_date))
           / datediff('day', inception_date, expiration_date)) AS earned_premium
FROM (
  SELECT *, unnest(generate_series(date_trunc('month', inception_date), CAST(expiration_date - 1 AS TIMESTAMP), INTERVAL 1 MONTH)) AS month
  FROM f_policy_metrics
) GROUP BY 1, 2
""")

MART_LINEAGE_SQL = _q("""
SELECT policy_id, 'policies' AS dataset, policy_id AS key_value, CAST(written_premium AS DECIMAL(38,2)) AS amount FROM stg_policies
UNION ALL SELECT policy_id, 'endorsements', endorsement_id, coalesce(premium_delta, 0) FROM stg_endorsements SEMI JOIN stg_policies USING (policy_id)
UNION ALL SELECT policy_id, 'payments', payment_id, amount FROM stg_payments SEMI JOIN stg_policies USING (policy_id)
UNION ALL SELECT policy_id, 'agents', agent_id, NULL FROM stg_policies SEMI JOIN stg_agents USING (agent_id)
""")

DASHBOARD_FILTER_CUBE_SQL = _q("""
SELECT agent_name, status, line_of_business, count(*) AS total_policies, CAST(sum(net_written_premium) AS DECIMAL(38,2)) AS total_net_written_premium,
       CAST(sum(collected_premium_total) AS DECIMAL(38,2)) AS total_collected,
       CASE WHEN sum(net_written_premium) > 0
            THEN CAST(sum(collected_premium_total) AS DOUBLE) / CAST(sum(net_written_premium) AS DOUBLE) * 100 ELSE 0.0 END AS collection_rate
FROM f_policy_metrics GROUP BY CUBE (agent_name, status, line_of_business)
HAVING (grouping(agent_name) = 1 OR agent_name IS NOT NULL) AND (grouping(status) = 1 OR status IS NOT NULL)
   AND (grouping(line_of_business) = 1 OR line_of_business IS NOT NULL)
""")

DASHBOARD_REPORT_SQL = _q("""
SELECT 'Key Performance Indicators' AS panel, position, label, CAST(value AS DOUBLE) AS value FROM (
  SELECT count(*) AS n, coalesce(sum(net_written_premium), 0) AS net, coalesce(sum(collected_premium_total), 0) AS paid FROM f_policy_metrics
), LATERAL (VALUES (1, 'Total Policies', CAST(n AS DOUBLE)), (2, 'Total Written Premium', CAST(net AS DOUBLE)), (3, 'Total Collected Premium', CAST(paid AS DOUBLE)),
            (4, 'Collection Rate', CASE WHEN net > 0 THEN CAST(paid AS DOUBLE) / CAST(net AS DOUBLE) * 100 ELSE 0 END)) AS v(position, label, value)
UNION ALL SELECT 'Top 10 Agents by Written Premium', CAST(row_number() OVER (ORDER BY sum(net_written_premium) DESC, agent_name) AS INTEGER) AS position, agent_name, CAST(sum(net_written_premium) AS DOUBLE)
FROM f_policy_metrics WHERE agent_name IS NOT NULL GROUP BY agent_name QUALIFY position <= 10
UNION ALL SELECT 'Monthly Written Premium Trend', CAST(row_number() OVER (ORDER BY strftime(inception_date, '%Y-%m')) AS INTEGER), strftime(inception_date, '%Y-%m'), CAST(sum(net_written_premium) AS DOUBLE)
FROM f_policy_metrics GROUP BY strftime(inception_date, '%Y-%m')
UNION ALL SELECT 'Policy Status Distribution', CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER), status, CAST(count(*) AS DOUBLE)
FROM f_policy_metrics WHERE status IS NOT NULL GROUP BY status
""")

PAYMENT_DELIVERY_LOAD_SQL = f"""
WITH judged AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY arrival_seq) > 1 AS repeated,
         policy_id IN (SELECT policy_id FROM policies) AND NOT {_money_bad('amount')} AND {_pd('payment_date')} IS NOT NULL AS good
  FROM payment_deliveries
)
SELECT delivery_id, count(*) AS rows_received, count(*) FILTER (repeated) AS rows_repeated,
       count(*) FILTER (NOT repeated AND good IS NOT TRUE) AS rows_rejected, count(*) FILTER (NOT repeated AND good) AS rows_staged,
       CAST(coalesce(sum(CAST(round(amount, 2) AS DECIMAL(12,2))) FILTER (NOT repeated AND good), 0) AS DECIMAL(38,2)) AS amount_staged
FROM judged GROUP BY delivery_id
"""

# The same rules, but the last copy of each key counts; rows without an endorsement id keep their order.
LATEST_BASE = (
    BASE.replace("PARTITION BY policy_id ORDER BY _pos", "PARTITION BY policy_id ORDER BY _pos DESC")
    .replace("PARTITION BY payment_id ORDER BY _pos", "PARTITION BY payment_id ORDER BY _pos DESC")
    .replace("PARTITION BY endorsement_id ORDER BY _pos", "PARTITION BY endorsement_id ORDER BY CASE WHEN endorsement_id IS NULL THEN _pos ELSE -_pos END")
)
_FIGURES = "SELECT policy_id, net_written_premium AS net, collected_premium_total AS paid FROM f_policy_metrics"

CORRECTION_IMPACT_SQL = f"""
SELECT policy_id, f.net AS net_written_premium_first, l.net AS net_written_premium_latest, f.paid AS collected_premium_first, l.paid AS collected_premium_latest
FROM (WITH {BASE} {_FIGURES}) f FULL JOIN (WITH {LATEST_BASE} {_FIGURES}) l USING (policy_id)
WHERE f.net IS DISTINCT FROM l.net OR f.paid IS DISTINCT FROM l.paid
"""

RAW_LAYER_BUILD_SQL = DQ_SUMMARY_SQL
DQ_REPORT_CSV_SQL = DQ_SUMMARY_SQL
WAREHOUSE_BUILD_SQL = F_POLICY_METRICS_SQL
