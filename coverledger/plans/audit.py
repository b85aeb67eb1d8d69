"""One classification pass per input table, shared by the quality report and the cleaning.

Each uncleaned row gets its occurrence number, its reference flags and the outcome of every
row rule, computed once. The quality checks count flags over these rows; the cleaning keeps the
rows that no rule rejects and names the first rule that rejects the others. Because the cleaning
steps after deduplication are all row-level tests against fixed key sets (the key set of the
deduplicated policies equals the key set of the uncleaned ones), "the first failing rule in step
order" is exactly what applying the steps one after another would do.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.dates import implausible, parse_date
from coverledger.functions.money import is_missing_number
from coverledger.operators.identity import OCCURRENCE, with_occurrence
from coverledger.operators.membership import with_parent_flag
from coverledger.schemas import INPUTS

# Reject reasons in cleaning-step order.
DUPLICATE = "duplicate"
ORPHAN = "orphan"
NEGATIVE_OR_NULL = "negative_or_null"
MISSING_DATE = "missing_date"
INVALID_DATE = "invalid_date"
DATE_ORDER = "date_order"

# Cleaning steps per table, in the order they run, with the reason each one records.
CLEANING_STEPS = {
    "policies": (
        ("dedup", DUPLICATE),
        ("non_negative", NEGATIVE_OR_NULL),
        ("missing_dates", MISSING_DATE),
        ("invalid_dates", INVALID_DATE),
        ("date_order", DATE_ORDER),
    ),
    "endorsements": (
        ("dedup", DUPLICATE),
        ("orphans", ORPHAN),
        ("missing_dates", MISSING_DATE),
        ("invalid_dates", INVALID_DATE),
    ),
    "payments": (
        ("dedup", DUPLICATE),
        ("orphans", ORPHAN),
        ("non_negative", NEGATIVE_OR_NULL),
        ("missing_dates", MISSING_DATE),
        ("invalid_dates", INVALID_DATE),
    ),
    "agents": (("dedup", DUPLICATE),),
}

REASON = "_reason"
HAS_POLICY = "_has_policy"
AGENT_KNOWN = "_agent_known"


def any_of(conds: list[Column]) -> Column:
    return functools.reduce(operator.or_, conds)


def parsed(col: str) -> str:
    return f"_d_{col}"


def _with_parsed_dates(df: DataFrame, date_cols) -> DataFrame:
    return df.select("*", *[parse_date(F.col(c)).alias(parsed(c)) for c in date_cols])


def rule_columns(table: str, df: DataFrame) -> dict[str, Column]:
    """Boolean rejection test per cleaning reason for one table (None where a rule is absent)."""
    spec = INPUTS[table]
    rules: dict[str, Column] = {DUPLICATE: F.col(OCCURRENCE) > 1}
    if spec.parent_column:
        rules[ORPHAN] = ~F.col(HAS_POLICY)
    if spec.money_column and spec.money_column in df.columns:
        m = F.col(spec.money_column)
        rules[NEGATIVE_OR_NULL] = is_missing_number(m) | (m < 0)
    if spec.date_columns:
        rules[MISSING_DATE] = any_of([F.col(c).isNull() for c in spec.date_columns])
        rules[INVALID_DATE] = any_of([F.col(parsed(c)).isNull() for c in spec.date_columns])
    if table == "policies":
        inc, exp = F.col(parsed("inception_date")), F.col(parsed("expiration_date"))
        rules[DATE_ORDER] = ~(inc < exp)
    return rules


def reason_column(table: str, df: DataFrame) -> Column:
    """Name of the first cleaning step that removes the row, NULL when the row is kept."""
    rules = rule_columns(table, df)
    expr = None
    for _, reason in CLEANING_STEPS[table]:
        if reason not in rules:
            continue
        cond = F.coalesce(rules[reason], F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def audit_table(
    table: str,
    raw: DataFrame,
    policies: DataFrame | None = None,
    agents: DataFrame | None = None,
    with_agent_flag: bool = True,
) -> DataFrame:
    """Classify every uncleaned row of ``table``.

    Adds ``occurrence``, reference flags (``_has_policy`` for children, ``_agent_known`` for
    policies), parsed dates ``_d_<col>`` and ``_reason``.
    """
    spec = INPUTS[table]
    df = raw
    if spec.parent_column:
        df = with_parent_flag(df, spec.parent_column, policies, "policy_id", HAS_POLICY, hash_parents=True)
    if table == "policies" and with_agent_flag and agents is not None:
        df = with_parent_flag(df, "agent_id", agents, "agent_id", AGENT_KNOWN)
    df = _with_parsed_dates(with_occurrence(df, spec.key, source=raw), spec.date_columns)
    return df.withColumn(REASON, reason_column(table, df))


def flag_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Uncleaned rows with parsed dates, for the quality report.

    No occurrence numbers and no per-row reference flags: the report counts distinct ids and
    counts child rows per reference value before meeting the parent ids.
    """
    return {t: _with_parsed_dates(raw[t], INPUTS[t].date_columns) for t in INPUTS}


def audit_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Classified rows of all four inputs."""
    return {
        "policies": audit_table("policies", raw["policies"], agents=raw["agents"]),
        "endorsements": audit_table("endorsements", raw["endorsements"], policies=raw["policies"]),
        "payments": audit_table("payments", raw["payments"], policies=raw["policies"]),
        "agents": audit_table("agents", raw["agents"]),
    }


def date_check_failed(col: str, as_of: dt.date | str | None) -> Column:
    """The valid-date check fails on NULL, unparseable or implausible text."""
    return implausible(F.col(parsed(col)), as_of)
