"""The batch jobs: raw layer, warehouse and the full refresh that chains them.

raw layer: read the four inputs with declared types, run the thirteen checks on the uncleaned
rows, clean them, store the four cleaned tables and the quality report (also as headed CSV).
warehouse: stage the cleaned tables, build the warehouse tables and the mart, store all seven,
then run the constraint tests on the staged tables.

Each job writes every table into a fresh version folder and publishes them together at the end
(see sources.tables), so a job that fails or is stopped leaves the previous state in place, a
failed one removes what it wrote, and a rerun reaches the same state as an uninterrupted run. Each layer is read back from what was
written before the next layer is built: lineage stays short and a lost executor only costs the
current layer.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.plans import models as M
from coverledger.plans.audit import flag_inputs
from coverledger.plans.cleaning import clean_tables
from coverledger.plans.quality import (
    constraint_not_null_count,
    constraint_relationships,
    constraint_unique,
    quality_report,
)
from coverledger.schemas import INPUT_ORDER, MODEL_NAMES
from coverledger.sources.csv import write_csv
from coverledger.sources.inputs import load_inputs
from coverledger.sources.tables import TableStore

log = logging.getLogger(__name__)

REPORT_TABLE = "quality_report"
CONSTRAINT_TABLE = "constraint_results"
RAW_PREFIX = "raw_"
REPORT_CSV_FOLDER = "reports"

Hook = Callable[[str, str], None]


class ConstraintViolation(RuntimeError):
    """Raised by a strict warehouse run whose staged tables fail a constraint test."""


def _noop(_name: str, _path: str) -> None:
    return None


def run_raw_layer(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: TableStore,
    as_of: dt.date | str | None = None,
    on_written: Hook = _noop,
) -> DataFrame:
    """Audit, clean and store the four inputs; returns the stored quality report.

    The report counts flags over the uncleaned rows (one aggregation per table); the cleaned
    tables come from one first-row aggregation per table plus row filters. Neither needs the
    rows numbered, so each input is shuffled once per output.
    """
    paths = {}
    report = quality_report(flag_inputs(raw), as_of)
    cleaned = clean_tables(raw)
    with store.run() as run_id:
        for name, df in {REPORT_TABLE: report, **{RAW_PREFIX + t: cleaned[t] for t in INPUT_ORDER}}.items():
            paths[name] = store.write(name, df, run_id)
            on_written(name, paths[name])
        stored_report = spark.read.parquet(paths[REPORT_TABLE])
        write_csv(stored_report.repartition(1).sortWithinPartitions("seq").drop("seq"), store.table_path(REPORT_CSV_FOLDER, run_id))
        store.commit(run_id, paths)
    return stored_report.orderBy("seq")


def read_cleaned(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(RAW_PREFIX + t) for t in INPUT_ORDER}


def constraint_results(staged: dict[str, DataFrame]) -> DataFrame:
    """Failing-row counts of the staged-table tests: not-null and unique ids, payment policies."""
    checks = []
    for table, column in (("stg_policies", "policy_id"), ("stg_endorsements", "endorsement_id"), ("stg_agents", "agent_id")):
        checks.append(
            constraint_not_null_count(staged[table], column, table).select(
                "dataset", "column_name", F.lit("not_null").alias("test"), "failing_rows"
            )
        )
        checks.append(
            constraint_unique(staged[table], column, table)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failing_rows"))
            .select(F.lit(table).alias("dataset"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "failing_rows")
        )
    rel = constraint_relationships(staged["stg_payments"], "policy_id", staged["stg_policies"], "policy_id")
    checks.append(
        rel.agg(F.count(F.lit(1)).cast("long").alias("failing_rows")).select(
            F.lit("stg_payments").alias("dataset"), F.lit("policy_id").alias("column_name"),
            F.lit("relationships").alias("test"), "failing_rows",
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def write_models(
    store: TableStore, cleaned: dict[str, DataFrame], run_id: str, on_written: Hook = _noop
) -> tuple[dict[str, str], dict[str, DataFrame]]:
    """Write the seven models, each built from the stored ones before it; returns folders and tables.

    So no cleaned table is computed twice. The tables become visible when ``run_id`` is committed.
    """
    paths: dict[str, str] = {}

    def materialize(name: str, df: DataFrame) -> DataFrame:
        paths[name] = store.write(name, df, run_id)
        on_written(name, paths[name])
        return store.spark.read.parquet(paths[name])

    sp = materialize("stg_policies", M.stg_policies(cleaned["policies"]))
    se = materialize("stg_endorsements", M.stg_endorsements(cleaned["endorsements"]))
    spay = materialize("stg_payments", M.stg_payments(cleaned["payments"]))
    sa = materialize("stg_agents", M.stg_agents(cleaned["agents"]))
    ppt = materialize("policy_premium_transactions", M.policy_premium_transactions(sp, M.endorsement_deltas(se)))
    cash = materialize("policy_cash_collections", M.policy_cash_collections(spay))
    mart = materialize("f_policy_metrics", M.f_policy_metrics(ppt, sa, spay))
    return paths, dict(zip(MODEL_NAMES, (sp, se, spay, sa, ppt, cash, mart)))


def run_warehouse(
    spark: SparkSession,
    store: TableStore,
    strict: bool = False,
    on_written: Hook = _noop,
) -> DataFrame:
    """Build and store the seven models from the stored cleaned tables; returns the mart.

    The constraint tests' failing-row counts are stored beside the models as
    ``constraint_results``; failures are logged, and raised only when ``strict``.
    """
    cleaned = read_cleaned(store)
    with store.run() as run_id:
        paths, models = write_models(store, cleaned, run_id, on_written)
        results = constraint_results(models)
        paths[CONSTRAINT_TABLE] = store.write(CONSTRAINT_TABLE, results, run_id)
        results = spark.read.parquet(paths[CONSTRAINT_TABLE])
        failing = [r.asDict() for r in results.where(F.col("failing_rows") > 0).collect()]
        if failing:
            log.warning("constraint tests failing on staged tables: %s", failing)
            if strict:
                raise ConstraintViolation(f"staged tables fail constraint tests: {failing}")
        store.commit(run_id, paths)
    return models["f_policy_metrics"]


def run_full_refresh(
    spark: SparkSession,
    input_dir: str,
    store_root: str,
    as_of: dt.date | str | None = None,
    input_format: str = "parquet",
    strict: bool = False,
    on_written: Hook = _noop,
) -> DataFrame:
    """Raw layer then warehouse, stopping at the first error; returns stored row counts."""
    store = TableStore(spark, store_root)
    raw = load_inputs(spark, input_dir, input_format)
    run_raw_layer(spark, raw, store, as_of, on_written=on_written)
    run_warehouse(spark, store, strict=strict, on_written=on_written)
    return stored_row_counts(store)


def stored_row_counts(store: TableStore, names: tuple[str, ...] | None = None) -> DataFrame:
    """Row count of each committed table, read back from storage, as one lazy union."""
    names = names or (REPORT_TABLE, *(RAW_PREFIX + t for t in INPUT_ORDER), *MODEL_NAMES)
    current = store.current_paths()
    counts = [
        store.spark.read.parquet(*current[n]).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
        if n in current
    ]
    if not counts:
        return store.spark.createDataFrame([], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
