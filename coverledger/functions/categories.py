"""Categorical columns: upper-casing and canonical payment methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of each canonical payment method, compared in lower case (spaces are not trimmed).
PAYMENT_METHOD_SPELLINGS = {
    "CARD": ("card", "credit card", "credit_card", "cc"),
    "ACH": ("ach", "ach transfer", "bank_transfer"),
    "CHECK": ("check", "cheque", "chk"),
}

ENDORSEMENT_TYPES = ("CANCEL", "INCREASE", "DECREASE", "REINSTATE")


def upper_untrimmed(value: Column) -> Column:
    """Upper-case without trimming, so ' gl' becomes ' GL'; NULL stays NULL."""
    return F.upper(value)


def canonical_payment_method(value: Column) -> Column:
    """Map known spellings to CARD, ACH or CHECK; upper-case anything else as it is."""
    lowered = F.lower(value)
    expr = None
    for canonical, spellings in PAYMENT_METHOD_SPELLINGS.items():
        cond = lowered.isin(*spellings)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(F.upper(value))
