"""Data-quality checks on the uncleaned inputs, and constraint tests on the staged tables.

The five checks mirror the upstream check functions: each returns one row
``(dataset, check, failed_rows, total_rows)`` and never raises. ``quality_report`` runs all
thirteen in their fixed order with one aggregation per table over flagged uncleaned rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.dates import EARLIEST_PLAUSIBLE, implausible, latest_plausible, parse_date
from coverledger.operators.identity import OCCURRENCE, row_identity
from coverledger.operators.membership import count_without_parent, keep_with_parent
from coverledger.plans.audit import AGENT_KNOWN, HAS_POLICY, date_check_failed, parsed
from coverledger.schemas import INPUTS

REPORT_COLUMNS = ("dataset", "check", "failed_rows", "total_rows")


def unique_label(key: str) -> str:
    return f"Unique {key}"


def foreign_key_label(child_col: str, parent_col: str) -> str:
    return f"Referential integrity {child_col}->{parent_col}"


def non_negative_label(col: str) -> str:
    return f"Non-negative {col}"


def valid_dates_label(col: str) -> str:
    return f"Valid {col}"


def date_logic_label(start_col: str, end_col: str) -> str:
    return f"Date logic {start_col}<{end_col}"


def _one_row(df: DataFrame, dataset: str, check: str, failed: Column) -> DataFrame:
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.lit(check).alias("check"),
        failed.cast("long").alias("failed_rows"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )


def check_unique(df: DataFrame, key: str, name: str) -> DataFrame:
    """Surplus rows per key: total rows minus distinct keys, all NULL keys counting as one."""
    failed = F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))
    return _one_row(df, name, unique_label(key), failed)


def check_non_negative(df: DataFrame, col: str, name: str) -> DataFrame:
    """Values below zero; NULL, NaN and zero pass."""
    return _one_row(df, name, non_negative_label(col), F.count_if(F.col(col) < 0))


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, child_col: str, parent_col: str, name: str
) -> DataFrame:
    """Child rows whose value matches no parent value (NULL matches only a NULL parent)."""
    failed = count_without_parent(child_df, child_col, parent_df, parent_col)
    total = child_df.agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
    return _stack_counts(failed, total, name, foreign_key_label(child_col, parent_col))


def _stack_counts(failed: DataFrame, total: DataFrame, dataset: str, check: str, seq: int | None = None) -> DataFrame:
    """One report row from a one-row failed count and a one-row total, without a join."""
    cols = ["failed_rows", "total_rows"]
    stacked = failed.select(F.col("failed_rows"), F.lit(None).cast("long").alias("total_rows")).unionByName(
        total.select(F.lit(None).cast("long").alias("failed_rows"), F.col("total_rows"))
    )
    head = [F.lit(seq).cast("int").alias("seq")] if seq is not None else []
    return stacked.agg(*[F.max(c).alias(c) for c in cols]).select(
        *head, F.lit(dataset).alias("dataset"), F.lit(check).alias("check"),
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
    )


def check_valid_dates(
    df: DataFrame, date_col: str, name: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """NULL, unparseable, pre-1900 or more than ten years after as_of."""
    failed = F.count_if(implausible(parse_date(F.col(date_col)), as_of))
    return _one_row(df, name, valid_dates_label(date_col), failed)


def check_date_logic(df: DataFrame, start_col: str, end_col: str, name: str) -> DataFrame:
    """End strictly before start, both parsing; equal or unparseable dates pass."""
    failed = F.count_if(parse_date(F.col(end_col)) < parse_date(F.col(start_col)))
    return _one_row(df, name, date_logic_label(start_col, end_col), failed)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unique_checks(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_unique(raw["policies"], "policy_id", "policies"),
        check_unique(raw["endorsements"], "endorsement_id", "endorsements"),
        check_unique(raw["payments"], "payment_id", "payments"),
    ])


def foreign_key_checks(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_foreign_key(raw["endorsements"], raw["policies"], "policy_id", "policy_id", "endorsements"),
        check_foreign_key(raw["payments"], raw["policies"], "policy_id", "policy_id", "payments"),
        check_foreign_key(raw["policies"], raw["agents"], "agent_id", "agent_id", "policies"),
    ])


def non_negative_checks(raw: dict[str, DataFrame]) -> DataFrame | None:
    frames = []
    if "written_premium" in raw["policies"].columns:
        frames.append(check_non_negative(raw["policies"], "written_premium", "policies"))
    if "amount" in raw["payments"].columns:
        frames.append(check_non_negative(raw["payments"], "amount", "payments"))
    return _union(frames) if frames else None


def valid_date_checks(raw: dict[str, DataFrame], as_of=None) -> DataFrame:
    return _union([
        check_valid_dates(raw["policies"], "inception_date", "policies", as_of),
        check_valid_dates(raw["policies"], "expiration_date", "policies", as_of),
        check_valid_dates(raw["endorsements"], "effective_date", "endorsements", as_of),
        check_valid_dates(raw["payments"], "payment_date", "payments", as_of),
    ])


def date_logic_checks(raw: dict[str, DataFrame]) -> DataFrame:
    return check_date_logic(raw["policies"], "inception_date", "expiration_date", "policies")


def report_plan(columns: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """The checks in report order as (dataset, label, flag name); the sign checks only when
    their column exists."""
    plan = [
        ("policies", unique_label("policy_id"), "dup"),
        ("endorsements", unique_label("endorsement_id"), "dup"),
        ("payments", unique_label("payment_id"), "dup"),
        ("endorsements", foreign_key_label("policy_id", "policy_id"), "orphan"),
        ("payments", foreign_key_label("policy_id", "policy_id"), "orphan"),
        ("policies", foreign_key_label("agent_id", "agent_id"), "unknown_agent"),
    ]
    if "written_premium" in columns["policies"]:
        plan.append(("policies", non_negative_label("written_premium"), "negative"))
    if "amount" in columns["payments"]:
        plan.append(("payments", non_negative_label("amount"), "negative"))
    plan += [
        ("policies", valid_dates_label("inception_date"), "bad_inception_date"),
        ("policies", valid_dates_label("expiration_date"), "bad_expiration_date"),
        ("policies", date_logic_label("inception_date", "expiration_date"), "reversed_term"),
        ("endorsements", valid_dates_label("effective_date"), "bad_effective_date"),
        ("payments", valid_dates_label("payment_date"), "bad_payment_date"),
    ]
    return plan


def check_flags(table: str, audited: DataFrame, as_of=None) -> dict[str, Column]:
    """Per-row failure flag of every check that runs on ``table``; "dup" needs numbered rows."""
    flags: dict[str, Column] = {"dup": F.col(OCCURRENCE) > 1}
    if table in ("endorsements", "payments"):
        flags["orphan"] = ~F.col(HAS_POLICY)
    if table == "policies":
        flags["unknown_agent"] = ~F.col(AGENT_KNOWN)
        if "written_premium" in audited.columns:
            flags["negative"] = F.coalesce(F.col("written_premium") < 0, F.lit(False))
        flags["bad_inception_date"] = date_check_failed("inception_date", as_of)
        flags["bad_expiration_date"] = date_check_failed("expiration_date", as_of)
        flags["reversed_term"] = F.coalesce(
            F.col(parsed("expiration_date")) < F.col(parsed("inception_date")), F.lit(False)
        )
    if table == "endorsements":
        flags["bad_effective_date"] = date_check_failed("effective_date", as_of)
    if table == "payments":
        if "amount" in audited.columns:
            flags["negative"] = F.coalesce(F.col("amount") < 0, F.lit(False))
        flags["bad_payment_date"] = date_check_failed("payment_date", as_of)
    return flags


KEYS = {"policies": "policy_id", "endorsements": "endorsement_id", "payments": "payment_id"}


def _failed_count(table: str, flag: str, flags: dict[str, Column], numbered: bool) -> Column:
    if flag == "dup" and not numbered:
        return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(KEYS[table])))
    return F.count_if(flags[flag])


FK_CHECKS = {
    ("endorsements", "orphan"): ("endorsements", "policy_id", "policies", "policy_id"),
    ("payments", "orphan"): ("payments", "policy_id", "policies", "policy_id"),
    ("policies", "unknown_agent"): ("policies", "agent_id", "agents", "agent_id"),
}


def quality_report(audited: dict[str, DataFrame], as_of=None) -> DataFrame:
    """The thirteen checks in report order.

    ``audited`` holds per-table rows from ``audit_inputs`` (numbered, with reference flags) or
    ``flag_inputs`` (neither: uniqueness is then total rows minus distinct keys and reference
    checks count child rows per value before meeting the parent ids). Row checks of one table
    share one aggregation. Columns: seq, dataset, check, failed_rows, total_rows.
    """
    plan = report_plan({t: df.columns for t, df in audited.items()})
    frames = []
    for table in ("policies", "endorsements", "payments"):
        df = audited[table]
        numbered = OCCURRENCE in df.columns
        entries = []
        for seq, (ds, label, flag) in enumerate(plan, 1):
            if ds != table:
                continue
            flagged = flag in ("orphan", "unknown_agent") and (HAS_POLICY if flag == "orphan" else AGENT_KNOWN) in df.columns
            if (table, flag) in FK_CHECKS and not flagged:
                child, ccol, parent, pcol = FK_CHECKS[(table, flag)]
                failed = count_without_parent(audited[child], ccol, audited[parent], pcol)
                total = audited[child].agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
                frames.append(_stack_counts(failed, total, table, label, seq))
            else:
                entries.append((seq, label, flag))
        flags = check_flags(table, df, as_of)
        aggs = [F.count(F.lit(1)).alias("_total")] + [
            _failed_count(table, flag, flags, numbered).alias(f"_f{seq}") for seq, _, flag in entries
        ]
        counted = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(seq).alias("seq"),
                F.lit(table).alias("dataset"),
                F.lit(label).alias("check"),
                F.col(f"_f{seq}").cast("long").alias("failed_rows"),
                F.col("_total").cast("long").alias("total_rows"),
            )
            for seq, label, _ in entries
        ])
        frames.append(counted.select(F.inline(rows)))
    report = _union(frames)
    return report.select(F.col("seq").cast("int"), *REPORT_COLUMNS).orderBy("seq")


def failure_detail(audited: dict[str, DataFrame], key_of: dict[str, str], as_of=None) -> DataFrame:
    """Every uncleaned row failing a check, named by (dataset, check, key_value, occurrence)."""
    plan = report_plan({t: df.columns for t, df in audited.items()})
    frames = []
    for table in ("policies", "endorsements", "payments"):
        flags = check_flags(table, audited[table], as_of)
        labels = [F.when(flags[flag], F.lit(label)) for ds, label, flag in plan if ds == table]
        failing = F.filter(F.array(*labels), lambda x: x.isNotNull())
        df = audited[table]
        frames.append(
            df.select(
                F.lit(table).alias("dataset"),
                F.explode(failing).alias("check"),
                F.col(key_of[table]).cast("string").alias("key_value"),
                F.col(OCCURRENCE).cast("long").alias("occurrence"),
            )
        )
    return _union(frames)


# The report split by cause.

def report_by_cause(raw: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """The quality report with each check's failures split by cause, one row per check and cause.

    Every failing row has one cause, so the rows of a check add up to its failures in the report.
    Each table is summed once for its row checks; references are counted per value first.
    """
    frames = []
    for table, spec in INPUTS.items():
        df, causes = raw[table], []
        if table != "agents":
            causes.append((unique_label(spec.key), "repeated", F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(spec.key)))))
        if spec.money_column and spec.money_column in df.columns:
            causes.append((non_negative_label(spec.money_column), "negative", F.count_if(F.col(spec.money_column) < 0)))
        for column in spec.date_columns:
            text, day, check = F.col(column), parse_date(F.col(column)), valid_dates_label(column)
            causes += [
                (check, "missing", F.count_if(text.isNull())), (check, "unparseable", F.count_if(text.isNotNull() & day.isNull())),
                (check, "too_old", F.count_if(day < F.lit(EARLIEST_PLAUSIBLE))), (check, "too_far_ahead", F.count_if(day > latest_plausible(as_of))),
            ]
        if table == "policies":
            start, end = "inception_date", "expiration_date"
            causes.append((date_logic_label(start, end), "reversed", F.count_if(parse_date(F.col(end)) < parse_date(F.col(start)))))
        if causes:
            counts = df.agg(F.count(F.lit(1)).alias("total"), *[failed.alias(f"n{i}") for i, (_, _, failed) in enumerate(causes)])
            frames.append(counts.select(F.inline(F.array(*[
                F.struct(F.lit(table).alias("dataset"), F.lit(check).alias("check"), F.lit(cause).alias("cause"),
                         F.col(f"n{i}").cast("long").alias("failed_rows"), F.col("total").alias("total_rows"))
                for i, (check, cause, _) in enumerate(causes)
            ]))))
    for table, column, parent, key in (
        ("endorsements", "policy_id", "policies", "policy_id"), ("payments", "policy_id", "policies", "policy_id"), ("policies", "agent_id", "agents", "agent_id"),
    ):
        total = raw[table].agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
        for cause, rows in (("missing", F.col(column).isNull()), ("unknown", F.col(column).isNotNull())):
            failed = count_without_parent(raw[table].where(rows), column, raw[parent], key)
            row = _stack_counts(failed, total, table, foreign_key_label(column, key))
            frames.append(row.select("dataset", "check", F.lit(cause).alias("cause"), "failed_rows", "total_rows"))
    return _union(frames)


# Constraint tests on staged tables (declared as column tests on the staging models).

def constraint_unique(df: DataFrame, column: str, dataset: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(dataset).alias("dataset"), "key_value", "n")
    )


def constraint_not_null_count(df: DataFrame, column: str, dataset: str) -> DataFrame:
    """One row counting the rows whose ``column`` is NULL; present even when nothing fails."""
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.lit(column).alias("column_name"),
        F.count_if(F.col(column).isNull()).cast("long").alias("failing_rows"),
    )


def constraint_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL ``column`` equal to no parent ``field`` (plain equality)."""
    return keep_with_parent(child.where(F.col(column).isNotNull()), column, parent, field, how="left_anti")


__all__ = [
    "check_date_logic",
    "check_foreign_key",
    "check_non_negative",
    "check_unique",
    "check_valid_dates",
    "constraint_not_null_count",
    "constraint_relationships",
    "constraint_unique",
    "failure_detail",
    "keep_with_parent",
    "quality_report",
    "row_identity",
]
