"""Reference checks: does a child value occur among the parent values?

NULL matches NULL here, as the upstream tooling did: a NULL child value has a parent only when
some parent value is NULL. Every join is an ordinary equi-join on two non-null columns, so AQE
may broadcast a side that proves small at run time. Skew is handled per use: filters are semi
joins whose sides are plain shuffles (AQE splits a hot child value), counts aggregate the child
per value before joining, and per-row flags are left joins whose sides are shuffled alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.operators.identity import null_safe_key, text_key


def distinct_keys(parent: DataFrame, parent_col: str, prefix: str) -> DataFrame:
    return parent.select(*null_safe_key(F.col(parent_col), prefix)).distinct()


def with_parent_flag(
    child: DataFrame,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
    out: str,
    hash_parents: bool = False,
) -> DataFrame:
    """Add boolean ``out``: True when the child's value occurs among the parent's values.

    One left join with the distinct parent values. They are joined on a text derived from the
    columns that made them distinct, so both sides are shuffled for the join and AQE can split a
    hot child value. ``hash_parents`` keeps a task's share of the parent values in memory, which
    spares it from sorting its child rows: right for parents fewer and narrower than their children.
    """
    pfx, key = f"_{out}_p", f"_{out}_k"
    keys = distinct_keys(parent, parent_col, pfx).select(
        text_key(F.when(~F.col(f"{pfx}_n"), F.col(f"{pfx}_v"))).alias(pfx)
    )
    if hash_parents:
        keys = keys.hint("shuffle_hash")
    keyed = child.withColumn(key, text_key(F.col(child_col)))
    return keyed.join(keys, F.col(key) == F.col(pfx), "left").withColumn(out, F.col(pfx).isNotNull()).drop(key, pfx)


def with_parent_flag_lookup(
    child: DataFrame,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
    out: str,
) -> DataFrame:
    """As ``with_parent_flag``, as one left join against the distinct parent values.

    For streams, where the child is one micro-batch and the parent a fixed lookup table.
    """
    pfx = f"_{out}_p"
    cfx = f"_{out}_c"
    keys = distinct_keys(parent, parent_col, pfx).withColumn(out, F.lit(True))
    c = child.select("*", *null_safe_key(F.col(child_col), cfx))
    cond = (F.col(f"{cfx}_v") == F.col(f"{pfx}_v")) & (F.col(f"{cfx}_n") == F.col(f"{pfx}_n"))
    joined = c.join(keys, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop(
        f"{cfx}_v", f"{cfx}_n", f"{pfx}_v", f"{pfx}_n"
    )


def keep_with_parent(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, how: str = "left_semi"
) -> DataFrame:
    """Child rows whose value occurs among the parent's values (NULL matching NULL).

    With ``how="left_anti"``, the other rows. A semi join returns each child row at most once however often a parent value repeats, so the
    parent side is not deduplicated first: both sides then reach the join as plain shuffles,
    which is what AQE needs to split a hot child value over several tasks.
    """
    pfx, cfx = "_kp_p", "_kp_c"
    keys = parent.select(*null_safe_key(F.col(parent_col), pfx))
    c = child.select("*", *null_safe_key(F.col(child_col), cfx))
    cond = (F.col(f"{cfx}_v") == F.col(f"{pfx}_v")) & (F.col(f"{cfx}_n") == F.col(f"{pfx}_n"))
    return c.join(keys, cond, how).drop(f"{cfx}_v", f"{cfx}_n")


def count_without_parent(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: the number of child rows whose value occurs among no parent values.

    Child rows are counted per value first (combined map-side, so a value held by a third of the
    rows leaves each task as one row); only the per-value counts meet the parent values.
    """
    per_value = child.groupBy(*null_safe_key(F.col(child_col), "_cv")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(*null_safe_key(F.col(parent_col), "_pv"))
    cond = (F.col("_cv_v") == F.col("_pv_v")) & (F.col("_cv_n") == F.col("_pv_n"))
    missing = per_value.join(keys, cond, "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("failed_rows"))


def without_received(rows: DataFrame, received: DataFrame, key: str, among: DataFrame | None = None) -> DataFrame:
    """Rows whose ``key`` isn't among those received before; NULL keys are one value.

    The history is first cut to the keys of these rows. They are few, so Spark can broadcast them
    and neither shuffles nor sorts the history. ``among`` may name a table that holds all of these
    keys and is cheaper to read than ``rows``.
    """
    new = distinct_keys(rows if among is None else among, key, "_n")
    old = received.select(*null_safe_key(F.col(key), "_o"))
    same = (F.col("_n_v") == F.col("_o_v")) & (F.col("_n_n") == F.col("_o_n"))
    known = old.join(new, same, "left_semi").distinct()
    keyed = rows.select("*", *null_safe_key(F.col(key), "_n"))
    return keyed.join(known, same, "left_anti").drop("_n_v", "_n_n")
