"""Staging, warehouse and mart models: functions from cleaned tables to the seven model tables.

Dependency order: the four staging tables, then endorsement sums and policy premium
transactions, daily cash collections, and the policy mart. Child tables are aggregated to one
row per policy *before* they are joined to policies, so a policy with many payments (a fleet
policy may carry a tenth of them) is combined map-side and never multiplies rows in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.categories import ENDORSEMENT_TYPES, canonical_payment_method, upper_untrimmed
from coverledger.functions.dates import parse_date
from coverledger.functions.money import AMOUNT_TYPE, PREMIUM_TYPE, TOTAL_TYPE, to_cents, zero_if_null


def stg_policies(policies: DataFrame) -> DataFrame:
    """Parsed dates, upper-cased line and status, premium rounded to cents."""
    return policies.select(
        "policy_id",
        "insured_name",
        parse_date(F.col("inception_date")).alias("inception_date"),
        parse_date(F.col("expiration_date")).alias("expiration_date"),
        upper_untrimmed(F.col("line_of_business")).alias("line_of_business"),
        to_cents(F.col("written_premium"), PREMIUM_TYPE).alias("written_premium"),
        upper_untrimmed(F.col("status")).alias("status"),
        "agent_id",
    )


def stg_endorsements(endorsements: DataFrame) -> DataFrame:
    """Delta rounded to cents, parsed date, upper-cased type."""
    return endorsements.select(
        "endorsement_id",
        "policy_id",
        to_cents(F.col("premium_delta"), AMOUNT_TYPE).alias("premium_delta"),
        parse_date(F.col("effective_date")).alias("effective_date"),
        upper_untrimmed(F.col("transaction_type")).alias("transaction_type"),
    )


def staged_payment_columns() -> list[Column]:
    return [
        F.col("payment_id"),
        F.col("policy_id"),
        parse_date(F.col("payment_date")).alias("payment_date"),
        to_cents(F.col("amount"), AMOUNT_TYPE).alias("amount"),
        canonical_payment_method(F.col("payment_method")).alias("payment_method"),
    ]


def stg_payments(payments: DataFrame) -> DataFrame:
    """Parsed date, amount rounded to cents, canonical payment method."""
    return payments.select(*staged_payment_columns())


def stg_agents(agents: DataFrame) -> DataFrame:
    """Rate in whole basis points, and the unrounded rate as a fraction (810 -> 0.081)."""
    rate = F.col("commission_rate_bps").cast("double")
    return agents.select(
        "agent_id",
        "agent_name",
        F.round(rate).cast("int").alias("commission_rate_bps"),
        (rate / F.lit(10000.0)).alias("commission_rate"),
    )


def endorsement_deltas(stg_end: DataFrame) -> DataFrame:
    """Per policy: delta sums for each known type and over all rows (NULL over no values)."""
    kind = F.col("transaction_type")
    delta = F.col("premium_delta")
    sums = [
        F.sum(F.when(kind == F.lit(t), delta)).cast(TOTAL_TYPE).alias(f"endorsement_delta_{t.lower()}")
        for t in ENDORSEMENT_TYPES
    ]
    return stg_end.groupBy("policy_id").agg(
        *sums, F.sum(delta).cast(TOTAL_TYPE).alias("endorsement_delta_total")
    )


def policy_premium_transactions(stg_pol: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every staged policy with its base premium and zero-filled endorsement sums."""
    joined = stg_pol.join(deltas, "policy_id", "left")
    return joined.select(
        "policy_id",
        "line_of_business",
        "insured_name",
        "inception_date",
        "expiration_date",
        "status",
        zero_if_null(F.col("written_premium"), PREMIUM_TYPE).alias("written_premium_base"),
        zero_if_null(F.col("endorsement_delta_cancel")).alias("endorsement_delta_cancel"),
        zero_if_null(F.col("endorsement_delta_increase")).alias("endorsement_delta_increase"),
        zero_if_null(F.col("endorsement_delta_total")).alias("endorsement_delta_total"),
        zero_if_null(F.col("endorsement_delta_decrease")).alias("endorsement_delta_decrease"),
        zero_if_null(F.col("endorsement_delta_reinstate")).alias("endorsement_delta_reinstate"),
        "agent_id",
    )


def collected_per_policy(stg_pay: DataFrame) -> DataFrame:
    """Total staged payment amount per policy."""
    return stg_pay.groupBy("policy_id").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("collected_premium_total")
    )


def policy_cash_collections(stg_pay: DataFrame) -> DataFrame:
    """Cash per policy per payment day; days without payments are absent."""
    return stg_pay.groupBy("policy_id", "payment_date").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
    )


MART_COLUMNS = (
    "policy_id",
    "line_of_business",
    "insured_name",
    "inception_date",
    "expiration_date",
    "status",
    "written_premium_base",
    "endorsement_delta_total",
    "net_written_premium",
    "collected_premium_total",
    "agent_id",
    "agent_name",
)


def f_policy_metrics(ppt: DataFrame, stg_agt: DataFrame, stg_pay: DataFrame) -> DataFrame:
    """The policy mart: net written premium, collected premium and agent name per policy.

    No status, date or as-of filter. An unknown or NULL agent id keeps its value with a NULL name.
    """
    names = stg_agt.select("agent_id", "agent_name")
    collected = collected_per_policy(stg_pay)
    # Agents last: the two joins by policy then share one shuffle of the policies.
    joined = ppt.join(collected, "policy_id", "left").join(names, "agent_id", "left")
    net = zero_if_null(F.col("written_premium_base")) + zero_if_null(F.col("endorsement_delta_total"))
    return joined.select(
        "policy_id",
        "line_of_business",
        "insured_name",
        "inception_date",
        "expiration_date",
        "status",
        F.col("written_premium_base").cast(PREMIUM_TYPE).alias("written_premium_base"),
        F.col("endorsement_delta_total").cast(TOTAL_TYPE).alias("endorsement_delta_total"),
        net.cast(TOTAL_TYPE).alias("net_written_premium"),
        zero_if_null(F.col("collected_premium_total")).alias("collected_premium_total"),
        "agent_id",
        "agent_name",
    )


def slim_mart(cleaned: dict[str, DataFrame], columns: tuple[str, ...]) -> DataFrame:
    """The given columns of the policy mart, joining only the tables that they come from.

    Endorsement sums by type (``endorsement_delta_cancel`` and so on) may be asked for as well.

    ``cleaned`` may hold children of unknown policies; the joins start from policies.
    """
    policies = stg_policies(cleaned["policies"])
    sums = [c for c in columns if c.startswith("endorsement_delta_") and c != "endorsement_delta_total"]
    if {"endorsement_delta_total", "net_written_premium"} & set(columns):
        sums.append("endorsement_delta_total")
    if sums:
        policies = policies.join(endorsement_deltas(stg_endorsements(cleaned["endorsements"])).select("policy_id", *sums), "policy_id", "left")
    if "collected_premium_total" in columns:
        policies = policies.join(collected_per_policy(stg_payments(cleaned["payments"])), "policy_id", "left")
    if "agent_name" in columns:
        policies = policies.join(stg_agents(cleaned["agents"]).select("agent_id", "agent_name"), "agent_id", "left")
    figures = {c: zero_if_null(F.col(c)) for c in (*sums, "collected_premium_total")}
    figures["written_premium_base"] = base = zero_if_null(F.col("written_premium"), PREMIUM_TYPE)
    if "net_written_premium" in columns:
        figures["net_written_premium"] = (base + figures["endorsement_delta_total"]).cast(TOTAL_TYPE)
    return policies.select(*[figures[c].alias(c) if c in figures else F.col(c) for c in columns])


def build_models(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven models (plus the endorsement sums) from the four cleaned tables."""
    sp = stg_policies(cleaned["policies"])
    se = stg_endorsements(cleaned["endorsements"])
    spay = stg_payments(cleaned["payments"])
    sa = stg_agents(cleaned["agents"])
    deltas = endorsement_deltas(se)
    ppt = policy_premium_transactions(sp, deltas)
    return {
        "stg_policies": sp,
        "stg_endorsements": se,
        "stg_payments": spay,
        "stg_agents": sa,
        "endorsement_deltas": deltas,
        "policy_premium_transactions": ppt,
        "policy_cash_collections": policy_cash_collections(spay),
        "f_policy_metrics": f_policy_metrics(ppt, sa, spay),
    }
