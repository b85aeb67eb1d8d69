"""Column expressions built from Spark's own functions (they stay inside whole-stage codegen)."""

from coverledger.functions.categories import canonical_payment_method, upper_untrimmed
from coverledger.functions.dates import implausible, month_label, parse_date
from coverledger.functions.money import collection_rate, to_cents, total, zero_if_null

__all__ = [
    "canonical_payment_method",
    "collection_rate",
    "implausible",
    "month_label",
    "parse_date",
    "to_cents",
    "total",
    "upper_untrimmed",
    "zero_if_null",
]
