"""Portfolio reports over the mart and the staged tables.

Each report is one lazy DataFrame, so filters reach the scan of a stored mart and aggregates
run as partial (map-side) plus final aggregation. Rankings use a global window only after the
rows are reduced to one per group, and Spark trims each partition to its top rows before the
single-partition exchange; top-k reports use ``orderBy().limit()``, planned as a distributed
take-ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.functions.dates import month_label, to_date_param
from coverledger.functions.money import TOTAL_TYPE, collection_rate, total

DETAIL_COLUMNS = (
    "policy_id",
    "insured_name",
    "line_of_business",
    "status",
    "inception_date",
    "expiration_date",
    "net_written_premium",
    "collected_premium_total",
    "agent_name",
)


# Saved queries.

def agent_premium_totals(mart: DataFrame) -> DataFrame:
    """Net written premium per (agent_id, agent_name); NULLs form their own groups."""
    return mart.groupBy("agent_id", "agent_name").agg(
        total(F.col("net_written_premium")).alias("net_written_premium")
    )


def top_agents_ranked(mart: DataFrame, n: int = 5) -> DataFrame:
    """Agents ranked by net written premium, standard competition rank, rank <= n (ties kept)."""
    totals = agent_premium_totals(mart)
    ranked = totals.withColumn(
        "top_n", F.rank().over(Window.orderBy(F.desc("net_written_premium"))).cast("long")
    )
    return ranked.where(F.col("top_n") <= n)


def collected_by_line(mart: DataFrame) -> DataFrame:
    """Collected premium per line of business, largest first, ties by line."""
    return (
        mart.groupBy("line_of_business")
        .agg(total(F.col("collected_premium_total")).alias("collected_premium_total"))
        .orderBy(F.desc("collected_premium_total"), F.asc_nulls_first("line_of_business"))
    )


def cancelled_and_reinstated(ppt: DataFrame) -> DataFrame:
    """Policies whose cancel sum and reinstate sum are both non-zero."""
    return ppt.where(
        (F.col("endorsement_delta_cancel") != 0) & (F.col("endorsement_delta_reinstate") != 0)
    ).select("policy_id", "inception_date", "expiration_date")


# Filters of the policy browser.

def filter_inception_range(
    mart: DataFrame, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """Rows with inception_date in [date_from, date_to]; all rows unless both ends are given."""
    lo, hi = to_date_param(date_from), to_date_param(date_to)
    if lo is None or hi is None:
        return mart
    return mart.where(F.col("inception_date").between(F.lit(lo), F.lit(hi)))


def filter_dimensions(
    mart: DataFrame,
    agent_name: str | None = None,
    status: str | None = None,
    line_of_business: str | None = None,
) -> DataFrame:
    """ANDed exact-equality filters; a missing parameter filters nothing, NULL never matches."""
    out = mart
    for column, value in (("agent_name", agent_name), ("status", status), ("line_of_business", line_of_business)):
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return out


def filtered_mart(mart: DataFrame, date_from=None, date_to=None, agent_name=None, status=None, line_of_business=None) -> DataFrame:
    return filter_dimensions(filter_inception_range(mart, date_from, date_to), agent_name, status, line_of_business)


def policy_detail(filtered: DataFrame) -> DataFrame:
    """The nine display columns in their fixed order (absent columns are skipped)."""
    return filtered.select(*[c for c in DETAIL_COLUMNS if c in filtered.columns])


# Dashboard figures.

def portfolio_kpis(mart: DataFrame) -> DataFrame:
    """Policy count, net written premium, collected premium and collection rate; zeros if empty."""
    sums = mart.agg(
        F.count(F.lit(1)).cast("long").alias("total_policies"),
        total(F.col("net_written_premium")).alias("total_net_written_premium"),
        total(F.col("collected_premium_total")).alias("total_collected"),
    )
    return sums.withColumn(
        "collection_rate", collection_rate(F.col("total_collected"), F.col("total_net_written_premium"))
    )


def monthly_premium_trend(mart: DataFrame) -> DataFrame:
    """Net written premium per 'yyyy-MM' inception month, ascending; empty months absent."""
    return (
        mart.groupBy(month_label(F.col("inception_date")).alias("month"))
        .agg(total(F.col("net_written_premium")).alias("net_written_premium"))
        .orderBy(F.asc_nulls_first("month"))
    )


def status_distribution(mart: DataFrame) -> DataFrame:
    """Policies per non-NULL status, most frequent first, ties by status."""
    return (
        mart.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast("long").alias("policy_count"))
        .orderBy(F.desc("policy_count"), F.asc("status"))
    )


def inception_date_bounds(mart: DataFrame) -> DataFrame:
    """Earliest and latest inception date; one row of NULLs when empty."""
    return mart.agg(F.min("inception_date").alias("min_date"), F.max("inception_date").alias("max_date"))


def filter_options(mart: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL agent names, statuses and lines of business."""
    dims = ["agent_name", "status", "line_of_business"]
    long = mart.select(*dims).unpivot([], dims, "dimension", "value")
    return (
        long.where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def top_agents_by_name(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k agent names with the largest net written premium; namesakes merged, NULLs out."""
    return (
        mart.where(F.col("agent_name").isNotNull())
        .groupBy("agent_name")
        .agg(total(F.col("net_written_premium")).alias("net_written_premium"))
        .orderBy(F.desc("net_written_premium"), F.asc("agent_name"))
        .limit(k)
    )


# Further portfolio questions.

def agent_collection_rate(mart: DataFrame) -> DataFrame:
    """Net, collected and collection rate per (agent_id, agent_name)."""
    sums = mart.groupBy("agent_id", "agent_name").agg(
        total(F.col("net_written_premium")).alias("net_written_premium"),
        total(F.col("collected_premium_total")).alias("collected_premium_total"),
    )
    return sums.withColumn(
        "collection_rate", collection_rate(F.col("collected_premium_total"), F.col("net_written_premium"))
    )


def collection_rate_by_line(mart: DataFrame) -> DataFrame:
    """Net, collected and collection rate per line of business."""
    sums = mart.groupBy("line_of_business").agg(
        total(F.col("net_written_premium")).alias("net_written_premium"),
        total(F.col("collected_premium_total")).alias("collected_premium_total"),
    )
    return sums.withColumn(
        "collection_rate", collection_rate(F.col("collected_premium_total"), F.col("net_written_premium"))
    )


def commission_by_agent(mart: DataFrame, stg_agt: DataFrame) -> DataFrame:
    """Commission implied by each known agent's rate on its net written premium.

    The mart is aggregated per agent_id first; only then is it joined to the agents, so a hot
    agent never skews the join.
    """
    per_agent = mart.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        total(F.col("net_written_premium")).alias("net_written_premium")
    )
    joined = per_agent.join(stg_agt, "agent_id", "inner")
    return joined.select(
        "agent_id",
        "agent_name",
        "net_written_premium",
        "commission_rate",
        (F.col("net_written_premium").cast("double") * F.col("commission_rate")).alias("commission_estimate"),
    )


def outstanding_premium_by_policy(mart: DataFrame) -> DataFrame:
    """Policies whose collected premium is below net written premium, with the gap."""
    return mart.where(F.col("collected_premium_total") < F.col("net_written_premium")).select(
        "policy_id",
        "agent_id",
        "net_written_premium",
        "collected_premium_total",
        (F.col("net_written_premium") - F.col("collected_premium_total")).cast(TOTAL_TYPE).alias("outstanding"),
    )


def unpaid_policies(mart: DataFrame, stg_pay: DataFrame) -> DataFrame:
    """Mart policies with no staged payment row at all (a zero sum still counts as paid)."""
    paid = stg_pay.select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    return mart.join(paid, "policy_id", "left_anti").select(
        "policy_id", "agent_id", "status", "net_written_premium"
    )


def cash_by_payment_method(stg_pay: DataFrame) -> DataFrame:
    """Payment count and cash per canonical payment method (NULL forms a group)."""
    return stg_pay.groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        total(F.col("amount")).alias("total_amount"),
    )


def monthly_cash_collections(daily: DataFrame) -> DataFrame:
    """Cash per payment month with the number of distinct paying policies, by month."""
    return (
        daily.groupBy(month_label(F.col("payment_date")).alias("month"))
        .agg(
            total(F.col("total_amount")).alias("total_amount"),
            F.count_distinct("policy_id").cast("long").alias("paying_policies"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


def endorsement_activity_by_type(stg_end: DataFrame) -> DataFrame:
    """Count and premium change of staged endorsements per transaction type."""
    return stg_end.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("long").alias("endorsements"),
        total(F.col("premium_delta")).alias("premium_delta_total"),
    )


def cash_totals_reconciliation(stg_pay: DataFrame, daily: DataFrame, mart: DataFrame) -> DataFrame:
    """Staged, daily and mart cash totals, and the cash of payments no mart policy carries.

    The three inputs are stacked as tagged columns and summed in one aggregation.
    """
    none = F.lit(None).cast(TOTAL_TYPE)
    stacked = (
        stg_pay.select(F.col("amount").cast(TOTAL_TYPE).alias("s"), none.alias("d"), none.alias("m"))
        .unionByName(daily.select(none.alias("s"), F.col("total_amount").cast(TOTAL_TYPE).alias("d"), none.alias("m")))
        .unionByName(mart.select(none.alias("s"), none.alias("d"), F.col("collected_premium_total").cast(TOTAL_TYPE).alias("m")))
    )
    sums = stacked.agg(
        total(F.col("s")).alias("staged_total"),
        total(F.col("d")).alias("daily_total"),
        total(F.col("m")).alias("mart_total"),
    )
    return sums.withColumn(
        "unmatched_total", (F.col("staged_total") - F.col("mart_total")).cast(TOTAL_TYPE)
    )


def premium_quantiles_by_line(mart: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Exact policy count and approximate p50, p90, p99 of net written premium per line.

    percentile_approx keeps a mergeable sketch per group, built map-side, so a line holding most
    policies costs no more than the others.
    """
    q = F.percentile_approx(
        F.col("net_written_premium").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    per_line = mart.groupBy("line_of_business").agg(
        F.count(F.lit(1)).cast("long").alias("policies"), q.alias("_q")
    )
    return per_line.select(
        "line_of_business",
        "policies",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_paying_policies_by_month(stg_pay: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Exact payment count and estimated distinct paying policies per payment month."""
    return stg_pay.groupBy(month_label(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.approx_count_distinct("policy_id", rsd).cast("double").alias("paying_policies"),
    )


def policy_status_by_line(mart: DataFrame) -> DataFrame:
    """Policies and net written premium per (line_of_business, status); NULLs form groups."""
    return mart.groupBy("line_of_business", "status").agg(
        F.count(F.lit(1)).cast("long").alias("policies"),
        total(F.col("net_written_premium")).alias("net_written_premium"),
    )


def agent_policy_counts(mart: DataFrame) -> DataFrame:
    """Per agent id: policies, distinct lines of business and net written premium."""
    return mart.groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("long").alias("policies"),
        F.count_distinct("line_of_business").cast("long").alias("lines"),
        total(F.col("net_written_premium")).alias("net_written_premium"),
    )


def payment_method_by_month(stg_pay: DataFrame) -> DataFrame:
    """Payment count and cash per canonical payment method and 'yyyy-MM' payment month."""
    return stg_pay.groupBy(month_label(F.col("payment_date")).alias("month"), "payment_method").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        total(F.col("amount")).alias("total_amount"),
    )
