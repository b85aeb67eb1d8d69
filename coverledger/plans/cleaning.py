"""Cleaning rules: each single step as a filter, and the full cleaning in step order.

Policies: dedup, non-negative premium, no missing dates, parseable dates, inception before
expiration. Endorsements: dedup, known policy, date present and parseable. Payments: dedup, known
policy, non-negative amount, date present and parseable. Agents: dedup. Children are matched
against the deduplicated policies, so children of a policy that a later step drops stay in the
cleaned tables. Cleaned rows keep their original values and date text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.functions.dates import parse_date
from coverledger.functions.money import is_missing_number
from coverledger.operators.identity import OCCURRENCE, null_safe_key, row_identity, with_occurrence
from coverledger.operators.membership import keep_with_parent
from coverledger.plans.audit import CLEANING_STEPS, REASON, audit_inputs
from coverledger.schemas import INPUT_ORDER, INPUTS, ORDER_COLUMNS
from coverledger.sources.inputs import data_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Single steps on a numbered table (a column ``occurrence`` is present).

def first_rows(raw: DataFrame, key: str, partition_by_key: bool = True) -> DataFrame:
    """The first row in arrival order of each key, as one aggregation.

    ``min_by`` over the arrival order keeps the earliest copy; the aggregation combines copies
    map-side before the shuffle, so a key with millions of copies sends one row per task.
    With ``partition_by_key=False`` the grouping uses the NULL-safe key columns instead of the
    key: the same groups, but the result is not partitioned by the key, so a later join on it
    gets its own shuffle, which AQE can split when the other side holds a hot key.
    """
    cols = data_columns(raw)
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    if partition_by_key:
        # The grouping key itself is returned, so a later join on it needs no further shuffle.
        row = F.struct(*[F.col(c) for c in cols if c != key])
        first = raw.groupBy(key).agg(F.min_by(row, order).alias("_first"))
        return first.select(*[F.col(key) if c == key else F.col("_first")[c].alias(c) for c in cols])
    row = F.struct(*[F.col(c) for c in cols])
    return raw.groupBy(*null_safe_key(F.col(key), "_fr")).agg(F.min_by(row, order).alias("_first")).select("_first.*")


def drop_orphans(child: DataFrame, policies: DataFrame) -> DataFrame:
    """Children whose policy_id occurs among the policies (NULL only if a policy id is NULL)."""
    return keep_with_parent(child, "policy_id", policies, "policy_id")


def keep_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is zero or more; NULL and NaN are dropped. Absent column: unchanged."""
    if column not in df.columns:
        return df
    c = F.col(column)
    return df.where(~is_missing_number(c) & (c >= 0))


def drop_missing_dates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows with no NULL among ``columns`` (empty text is not NULL)."""
    return df.dropna(subset=list(columns))


def drop_invalid_dates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows whose date texts all parse; the text itself is kept."""
    cond = None
    for c in columns:
        ok = parse_date(F.col(c)).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def keep_date_order(df: DataFrame, start: str = "inception_date", end: str = "expiration_date") -> DataFrame:
    """Rows whose start parses to a day strictly before the parsed end."""
    return df.where(parse_date(F.col(start)) < parse_date(F.col(end)))


def numbered_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: with_occurrence(raw[t], INPUTS[t].key) for t in INPUT_ORDER}


def identities(frames: dict[str, DataFrame]) -> DataFrame:
    """(dataset, key_value, occurrence) of the rows of several numbered tables."""
    return _union([row_identity(df, t, INPUTS[t].key) for t, df in frames.items()])


def single_step(raw: dict[str, DataFrame], step: str) -> DataFrame:
    """Identities of the uncleaned rows that one cleaning step keeps, on the tables it applies to."""
    if step == "dedup":
        # The first copies are the distinct keys; no row needs a number.
        return identities({t: raw[t].select(INPUTS[t].key).distinct().withColumn(OCCURRENCE, F.lit(1)) for t in INPUT_ORDER})
    n = numbered_inputs(raw)
    if step == "orphans":
        kept = {t: drop_orphans(n[t], raw["policies"]) for t in ("endorsements", "payments")}
    elif step == "non_negative":
        kept = {
            "policies": keep_non_negative(n["policies"], "written_premium"),
            "payments": keep_non_negative(n["payments"], "amount"),
        }
    elif step == "missing_dates":
        kept = {t: drop_missing_dates(n[t], INPUTS[t].date_columns) for t in ("policies", "endorsements", "payments")}
    elif step == "invalid_dates":
        kept = {t: drop_invalid_dates(n[t], INPUTS[t].date_columns) for t in ("policies", "endorsements", "payments")}
    elif step == "date_order":
        kept = {"policies": keep_date_order(n["policies"])}
    else:
        raise ValueError(f"unknown cleaning step {step!r}")
    return identities(kept)


# Full cleaning.

def cleaned_from_audit(audited: DataFrame, columns: list[str]) -> DataFrame:
    """Rows no rule rejects, with the table's own columns only."""
    return audited.where(F.col(REASON).isNull()).select(*columns)


def clean_tables(
    raw: dict[str, DataFrame], audited: dict[str, DataFrame] | None = None, orphans_too: bool = False
) -> dict[str, DataFrame]:
    """The four cleaned tables, original columns and text, steps applied in order.

    ``orphans_too`` leaves out the match with policies, for results that join from policies and
    so never see the children of others.

    With ``audited`` rows at hand (the raw-layer job has them), the kept rows are read off the
    audit; otherwise each table is deduplicated by one aggregation and filtered.
    """
    if audited is not None:
        return {t: cleaned_from_audit(audited[t], data_columns(raw[t])) for t in INPUT_ORDER}
    out = {}
    for t in INPUT_ORDER:
        spec = INPUTS[t]
        # Agents are the small side of the mart's agent join; keeping them unpartitioned by
        # agent_id lets AQE split a hot agent on the policies side of that join.
        df = first_rows(raw[t], spec.key, partition_by_key=(t != "agents"))
        if spec.parent_column and not orphans_too:
            df = drop_orphans(df, raw["policies"])
        keep = row_rules(t, df)
        out[t] = df.where(keep) if keep is not None else df
    return out


def row_rules(table: str, df: DataFrame):
    """The cleaning rules after dedup and orphans, as one predicate (None for agents)."""
    spec = INPUTS[table]
    conds = []
    if spec.money_column and spec.money_column in df.columns:
        m = F.col(spec.money_column)
        conds.append(~is_missing_number(m) & (m >= 0))
    conds += [F.col(c).isNotNull() for c in spec.date_columns]
    conds += [parse_date(F.col(c)).isNotNull() for c in spec.date_columns]
    if table == "policies":
        conds.append(parse_date(F.col("inception_date")) < parse_date(F.col("expiration_date")))
    if not conds:
        return None
    keep = conds[0]
    for c in conds[1:]:
        keep = keep & c
    return keep


def rejected_rows(audited: dict[str, DataFrame]) -> DataFrame:
    """Every removed row with the first step that removed it."""
    return _union([
        audited[t]
        .where(F.col(REASON).isNotNull())
        .select(
            F.lit(t).alias("dataset"),
            F.col(INPUTS[t].key).cast("string").alias("key_value"),
            F.col(OCCURRENCE).cast("long").alias("occurrence"),
            F.col(REASON).alias("reason"),
        )
        for t in INPUT_ORDER
    ])


def step_counts(audited: dict[str, DataFrame]) -> DataFrame:
    """Rows entering and leaving each cleaning step per table.

    One aggregation per table counts the rows per reject reason; a step's rows_out is its
    rows_in minus the rows whose first failing step it is.
    """
    frames = []
    for t in INPUT_ORDER:
        steps = CLEANING_STEPS[t]
        counts = audited[t].agg(
            F.count(F.lit(1)).alias("_in"),
            *[F.count_if(F.col(REASON) == F.lit(reason)).alias(f"_r{i}") for i, (_, reason) in enumerate(steps)],
        )
        removed_before = F.lit(0)
        structs = []
        for i, (step, _) in enumerate(steps):
            rows_in = F.col("_in") - removed_before
            removed_before = removed_before + F.col(f"_r{i}")
            structs.append(
                F.struct(
                    F.lit(t).alias("dataset"),
                    F.lit(i + 1).alias("step_no"),
                    F.lit(step).alias("step"),
                    rows_in.cast("long").alias("rows_in"),
                    (F.col("_in") - removed_before).cast("long").alias("rows_out"),
                )
            )
        frames.append(counts.select(F.inline(F.array(*structs))))
    out = _union(frames)
    return out.select("dataset", F.col("step_no").cast("int"), "step", "rows_in", "rows_out")


__all__ = [
    "audit_inputs",
    "clean_tables",
    "drop_invalid_dates",
    "drop_missing_dates",
    "drop_orphans",
    "keep_date_order",
    "keep_non_negative",
    "rejected_rows",
    "single_step",
    "step_counts",
]
