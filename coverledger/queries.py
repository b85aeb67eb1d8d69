"""Named questions over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the four delivered inputs as ``policies.parquet``, ``endorsements.parquet``,
``payments.parquet`` and ``agents.parquet``. Read-only questions are lazy; the ones whose job is
to store something (tables, reports, exports) write under a fresh folder inside the session's
checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from coverledger.plans import cleaning as C
from coverledger.plans import quality as Q
from coverledger.plans import reports as R
from coverledger.plans.audit import audit_inputs, flag_inputs
from coverledger.plans.jobs import (
    REPORT_CSV_FOLDER,
    REPORT_TABLE,
    run_full_refresh,
    run_raw_layer,
    run_warehouse,
    stored_row_counts,
    write_models,
)
from coverledger.plans.models import MART_COLUMNS, build_models, slim_mart
from coverledger.plans.models import stg_endorsements as staged_endorsements
from coverledger.plans.models import stg_payments as staged_payments
from coverledger.plans.models import stg_policies as staged_policies
from coverledger.plans.models import collected_per_policy as per_policy_collected
from coverledger.schemas import INPUT_ORDER, MODEL_NAMES
from coverledger.session import apply_runtime_conf, fresh_work_dir
from coverledger.sources.inputs import load_inputs
from coverledger.sources.tables import TableStore, replace_tables


def inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four uncleaned inputs with arrival order; sets the session's runtime SQL settings."""
    apply_runtime_conf(spark)
    return load_inputs(spark, data_dir)


def cleaned(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four cleaned tables."""
    return C.clean_tables(inputs(spark, data_dir))


def models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven models and the endorsement sums, as lazy DataFrames."""
    return build_models(cleaned(spark, data_dir))


def mart(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The policy mart, or only some of its columns, which then read and shuffle no others."""
    raw = inputs(spark, data_dir)
    columns = columns or MART_COLUMNS
    used = {*columns, "agent_id"} if "agent_name" in columns else set(columns)
    unused = [c for c in ("insured_name", "line_of_business", "status", "agent_id") if c not in used]
    # Deduplication carries whole rows; a constant takes no room there and isn't read.
    raw["policies"] = raw["policies"].withColumns({c: F.lit(None).cast("string") for c in unused})
    return slim_mart(C.clean_tables(raw, orphans_too=True), columns)


AGENT = ("agent_id", "agent_name")
NET, COLLECTED = "net_written_premium", "collected_premium_total"


def browser_mart(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...],
    date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None,
) -> DataFrame:
    """Columns of the mart after the browser's filters, and those that the filters look at.

    A missing filter filters nothing; dates count only as a pair.
    """
    used = {"agent_name": agent_name, "status": status, "line_of_business": line_of_business, "inception_date": date_from and date_to}
    needed = dict.fromkeys([*columns, *[c for c, value in used.items() if value is not None]])
    return R.filtered_mart(mart(spark, data_dir, *needed), date_from, date_to, agent_name, status, line_of_business)


# Cleaning.

def clean_dedup(spark, data_dir):
    """Rows kept by deduplication alone: the first copy of each id in all four inputs."""
    return C.single_step(inputs(spark, data_dir), "dedup")


def clean_orphans(spark, data_dir):
    """Endorsement and payment rows whose policy id names a delivered policy."""
    return C.single_step(inputs(spark, data_dir), "orphans")


def clean_non_negative(spark, data_dir):
    """Policies with a premium and payments with an amount of zero or more."""
    return C.single_step(inputs(spark, data_dir), "non_negative")


def clean_missing_dates(spark, data_dir):
    """Rows with none of their date columns missing."""
    return C.single_step(inputs(spark, data_dir), "missing_dates")


def clean_invalid_dates(spark, data_dir):
    """Rows whose date texts all parse as real yyyy-MM-dd days."""
    return C.single_step(inputs(spark, data_dir), "invalid_dates")


def clean_date_order(spark, data_dir):
    """Policies whose inception day is strictly before their expiration day."""
    return C.single_step(inputs(spark, data_dir), "date_order")


def clean_raw_layer(spark, data_dir):
    """Clean all four inputs, store the cleaned tables, and name the kept rows."""
    raw = inputs(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "clean_raw_layer"))
    replace_tables(store, C.clean_tables(raw))
    # After deduplication every kept row is the first copy of its key.
    frames = [
        store.read(t).select(
            F.lit(t).alias("dataset"),
            F.col(k).cast("string").alias("key_value"),
            F.lit(1).cast("long").alias("occurrence"),
        )
        for t, k in (("policies", "policy_id"), ("endorsements", "endorsement_id"), ("payments", "payment_id"), ("agents", "agent_id"))
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_rejects_quarantine(spark, data_dir):
    """Every removed row with its reason, stored as a quarantine table and read back."""
    rejects = C.rejected_rows(audit_inputs(inputs(spark, data_dir)))
    store = TableStore(spark, fresh_work_dir(spark, "quarantine"))
    replace_tables(store, {"quarantine": rejects})
    return store.read("quarantine")


def clean_step_counts(spark, data_dir):
    """Rows entering and leaving each cleaning step, per table."""
    return C.step_counts(audit_inputs(inputs(spark, data_dir)))


# Models.

def stg_policies(spark, data_dir):
    """Staged policies: parsed dates, upper-cased line and status, premium in cents."""
    return models(spark, data_dir)["stg_policies"]


def stg_endorsements(spark, data_dir):
    """Staged endorsements: delta in cents, parsed date, upper-cased type."""
    return models(spark, data_dir)["stg_endorsements"]


def stg_payments(spark, data_dir):
    """Staged payments: parsed date, amount in cents, canonical payment method."""
    return models(spark, data_dir)["stg_payments"]


def stg_agents(spark, data_dir):
    """Staged agents: whole basis points and the rate as a fraction."""
    return models(spark, data_dir)["stg_agents"]


def endorsement_deltas(spark, data_dir):
    """Endorsement delta sums per policy, per known type and in total."""
    return models(spark, data_dir)["endorsement_deltas"]


def policy_premium_transactions(spark, data_dir):
    """Every staged policy with base premium and zero-filled endorsement sums."""
    return models(spark, data_dir)["policy_premium_transactions"]


def collected_per_policy(spark, data_dir):
    """Total staged payment amount per policy."""
    return per_policy_collected(models(spark, data_dir)["stg_payments"])


def policy_cash_collections(spark, data_dir):
    """Cash received per policy and payment day."""
    return models(spark, data_dir)["policy_cash_collections"]


def f_policy_metrics(spark, data_dir):
    """The policy mart: net written premium, collected premium and agent name."""
    return mart(spark, data_dir)


# Quality checks.

def dq_unique(spark, data_dir):
    """Surplus rows per id in the uncleaned policies, endorsements and payments."""
    return Q.unique_checks(inputs(spark, data_dir))


def dq_non_negative(spark, data_dir):
    """Negative premiums and payment amounts in the uncleaned inputs."""
    return Q.non_negative_checks(inputs(spark, data_dir))


def dq_foreign_key(spark, data_dir):
    """Child rows whose reference matches no parent id."""
    return Q.foreign_key_checks(inputs(spark, data_dir))


def dq_valid_dates(spark, data_dir, as_of=None):
    """Missing, unparseable and implausible dates in the uncleaned inputs."""
    return Q.valid_date_checks(inputs(spark, data_dir), as_of)


def dq_date_logic(spark, data_dir):
    """Uncleaned policies whose expiration precedes their inception."""
    return Q.date_logic_checks(inputs(spark, data_dir))


def dq_summary(spark, data_dir, as_of=None):
    """The thirteen quality checks in report order."""
    return Q.quality_report(flag_inputs(inputs(spark, data_dir)), as_of)


def quality_report_by_cause(spark, data_dir, as_of=None):
    """The quality report with each check's failures split by cause."""
    return Q.report_by_cause(inputs(spark, data_dir), as_of)


def dq_failure_detail(spark, data_dir, as_of=None):
    """Identities of failing rows per check, stored beside the report and read back."""
    raw = inputs(spark, data_dir)
    keys = {"policies": "policy_id", "endorsements": "endorsement_id", "payments": "payment_id"}
    store = TableStore(spark, fresh_work_dir(spark, "dq_failures"))
    replace_tables(store, {
        # The report only counts, so it needs no numbered rows.
        REPORT_TABLE: Q.quality_report(flag_inputs(raw), as_of),
        "quality_failures": Q.failure_detail(audit_inputs(raw), keys, as_of),
    })
    return store.read("quality_failures")


def constraint_unique(spark, data_dir):
    """Ids that occur more than once in policies, endorsements and agents."""
    raw = inputs(spark, data_dir)
    out = Q.constraint_unique(raw["policies"], "policy_id", "policies")
    out = out.unionByName(Q.constraint_unique(raw["endorsements"], "endorsement_id", "endorsements"))
    return out.unionByName(Q.constraint_unique(raw["agents"], "agent_id", "agents"))


def constraint_not_null(spark, data_dir):
    """Staged rows with a NULL id, per tested column."""
    m = models(spark, data_dir)
    out = Q.constraint_not_null_count(m["stg_policies"], "policy_id", "stg_policies")
    out = out.unionByName(Q.constraint_not_null_count(m["stg_endorsements"], "endorsement_id", "stg_endorsements"))
    return out.unionByName(Q.constraint_not_null_count(m["stg_agents"], "agent_id", "stg_agents"))


def constraint_relationships(spark, data_dir):
    """Staged payments whose policy is not among the staged policies."""
    m = models(spark, data_dir)
    rel = Q.constraint_relationships(m["stg_payments"], "policy_id", m["stg_policies"], "policy_id")
    return rel.select("payment_id", "policy_id")


# Saved queries and reports.

def top_agents_ranked(spark, data_dir):
    """Top five agents by net written premium, ties kept."""
    return R.top_agents_ranked(mart(spark, data_dir, *AGENT, NET))


def collected_by_line(spark, data_dir):
    """Collected premium per line of business, largest first."""
    return R.collected_by_line(mart(spark, data_dir, "line_of_business", COLLECTED))


def cancelled_and_reinstated(spark, data_dir):
    """Policies whose cancel and reinstate sums are both non-zero."""
    return R.cancelled_and_reinstated(mart(
        spark, data_dir, "policy_id", "inception_date", "expiration_date", "endorsement_delta_cancel", "endorsement_delta_reinstate"
    ))


def agent_premium_totals(spark, data_dir):
    """Net written premium per agent id and name."""
    return R.agent_premium_totals(mart(spark, data_dir, *AGENT, NET))


def portfolio_kpis(spark, data_dir):
    """Policies, net written premium, collected premium and collection rate of the book."""
    return R.portfolio_kpis(mart(spark, data_dir, NET, COLLECTED))


def monthly_premium_trend(spark, data_dir):
    """Net written premium per inception month."""
    return R.monthly_premium_trend(mart(spark, data_dir, "inception_date", NET))


def status_distribution(spark, data_dir):
    """Policies per status, most frequent first."""
    return R.status_distribution(mart(spark, data_dir, "status"))


def inception_date_bounds(spark, data_dir):
    """Earliest and latest inception day, the default browser range."""
    return R.inception_date_bounds(mart(spark, data_dir, "inception_date"))


def filter_options(spark, data_dir):
    """Distinct agent names, statuses and lines offered as browser filters."""
    return R.filter_options(mart(spark, data_dir, "agent_name", "status", "line_of_business"))


def top_agents_by_name(spark, data_dir):
    """The ten agent names with the largest net written premium."""
    return R.top_agents_by_name(mart(spark, data_dir, "agent_name", NET))


def filter_inception_range(spark, data_dir, date_from=None, date_to=None):
    """Mart rows with inception between two days, both included; all rows unless both are given."""
    return R.filter_inception_range(mart(spark, data_dir), date_from, date_to)


def filter_dimensions(spark, data_dir, agent_name=None, status=None, line_of_business=None):
    """Mart rows that match the given agent name, status and line of business."""
    return R.filter_dimensions(mart(spark, data_dir), agent_name, status, line_of_business)


def policy_detail(
    spark, data_dir, date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None
):
    """The nine-column detail view of the filtered mart."""
    return R.policy_detail(browser_mart(spark, data_dir, R.DETAIL_COLUMNS, date_from, date_to, agent_name, status, line_of_business))


def filtered_portfolio_kpis(
    spark, data_dir, date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None
):
    """Headline figures of the filtered mart."""
    return R.portfolio_kpis(browser_mart(spark, data_dir, (NET, COLLECTED), date_from, date_to, agent_name, status, line_of_business))


def filtered_monthly_trend(
    spark, data_dir, date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None
):
    """Monthly net written premium of the filtered mart."""
    return R.monthly_premium_trend(browser_mart(spark, data_dir, ("inception_date", NET), date_from, date_to, agent_name, status, line_of_business))


def filtered_status_distribution(
    spark, data_dir, date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None
):
    """Policies per status of the filtered mart."""
    return R.status_distribution(browser_mart(spark, data_dir, ("status",), date_from, date_to, agent_name, status, line_of_business))


def filtered_top_agent_names(
    spark, data_dir, date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None
):
    """Top ten agent names of the filtered mart."""
    return R.top_agents_by_name(browser_mart(spark, data_dir, ("agent_name", NET), date_from, date_to, agent_name, status, line_of_business))


def agent_collection_rate(spark, data_dir):
    """Net, collected and collection rate per agent id and name."""
    return R.agent_collection_rate(mart(spark, data_dir, *AGENT, NET, COLLECTED))


def collection_rate_by_line(spark, data_dir):
    """Net, collected and collection rate per line of business."""
    return R.collection_rate_by_line(mart(spark, data_dir, "line_of_business", NET, COLLECTED))


def commission_by_agent(spark, data_dir):
    """Commission implied by each known agent's rate on its net written premium."""
    return R.commission_by_agent(mart(spark, data_dir, "agent_id", NET), models(spark, data_dir)["stg_agents"])


def outstanding_premium_by_policy(spark, data_dir):
    """Policies whose collected premium is short of net written premium."""
    return R.outstanding_premium_by_policy(mart(spark, data_dir, "policy_id", "agent_id", NET, COLLECTED))


def unpaid_policies(spark, data_dir):
    """Mart policies without any staged payment."""
    # Payments of unknown policies match none of the mart's.
    payments = staged_payments(C.clean_tables(inputs(spark, data_dir), orphans_too=True)["payments"])
    return R.unpaid_policies(mart(spark, data_dir, "policy_id", "agent_id", "status", NET), payments)


def cash_by_payment_method(spark, data_dir):
    """Payment count and cash per canonical payment method."""
    return R.cash_by_payment_method(models(spark, data_dir)["stg_payments"])


def monthly_cash_collections(spark, data_dir):
    """Cash and paying policies per payment month."""
    return R.monthly_cash_collections(models(spark, data_dir)["policy_cash_collections"])


def endorsement_activity_by_type(spark, data_dir):
    """Count and premium change of staged endorsements per type."""
    return R.endorsement_activity_by_type(models(spark, data_dir)["stg_endorsements"])


def cash_totals_reconciliation(spark, data_dir):
    """Staged, daily and mart cash totals and the unmatched cash."""
    m = models(spark, data_dir)
    return R.cash_totals_reconciliation(m["stg_payments"], m["policy_cash_collections"], mart(spark, data_dir, COLLECTED))


def premium_quantiles_by_line(spark, data_dir):
    """Approximate p50, p90 and p99 of net written premium per line."""
    return R.premium_quantiles_by_line(mart(spark, data_dir, "line_of_business", NET))


def approx_paying_policies_by_month(spark, data_dir):
    """Payments and estimated distinct paying policies per month."""
    return R.approx_paying_policies_by_month(models(spark, data_dir)["stg_payments"])


def policy_status_by_line(spark, data_dir):
    """Policies and net written premium per line and status."""
    return R.policy_status_by_line(mart(spark, data_dir, "line_of_business", "status", NET))


def agent_policy_counts(spark, data_dir):
    """Policies, lines and net written premium per agent id."""
    return R.agent_policy_counts(mart(spark, data_dir, "agent_id", "line_of_business", NET))


def payment_method_by_month(spark, data_dir):
    """Payments and cash per payment method and month."""
    return R.payment_method_by_month(models(spark, data_dir)["stg_payments"])


# Accounts over time.


# The dashboard as a whole.


# Jobs and stored tables.


def raw_layer_build(spark, data_dir, as_of=None):
    """The ingest job on a fresh store: returns the stored quality report."""
    store = TableStore(spark, fresh_work_dir(spark, "raw_layer"))
    return run_raw_layer(spark, inputs(spark, data_dir), store, as_of)


def warehouse_build(spark, data_dir, as_of=None):
    """Raw layer then warehouse on a fresh store: returns the stored mart."""
    store = TableStore(spark, fresh_work_dir(spark, "warehouse"))
    run_raw_layer(spark, inputs(spark, data_dir), store, as_of)
    return run_warehouse(spark, store)


def full_refresh(spark, data_dir, as_of=None):
    """Raw layer then warehouse in one run: row counts of the stored tables."""
    return run_full_refresh(spark, data_dir, fresh_work_dir(spark, "full_refresh"), as_of)


def raw_parquet_roundtrip(spark, data_dir):
    """Store the four cleaned tables as Parquet, read them back and count them."""
    store = TableStore(spark, fresh_work_dir(spark, "raw_parquet"))
    replace_tables(store, C.clean_tables(inputs(spark, data_dir)))
    return stored_row_counts(store, INPUT_ORDER)


def warehouse_roundtrip(spark, data_dir):
    """Store the seven models as named tables and count them through SQL by name."""
    store = TableStore(spark, fresh_work_dir(spark, "warehouse_tables"))
    with store.run() as run_id:
        store.commit(run_id, write_models(store, cleaned(spark, data_dir), run_id)[0])
    store.register(list(MODEL_NAMES))
    union = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in MODEL_NAMES
    )
    return spark.sql(union)


def _file_order():
    return Window.orderBy(F.monotonically_increasing_id())


