"""The four delivered inputs: columns, declared types, keys and references."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class InputSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    date_columns: tuple[str, ...] = ()
    money_column: str | None = None
    parent_column: str | None = None  # child column that must name a policy
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def numeric_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "double"]


POLICIES = InputSpec(
    name="policies",
    columns=(
        ("policy_id", "string"),
        ("insured_name", "string"),
        ("inception_date", "string"),
        ("expiration_date", "string"),
        ("line_of_business", "string"),
        ("written_premium", "double"),
        ("status", "string"),
        ("agent_id", "string"),
    ),
    key="policy_id",
    date_columns=("inception_date", "expiration_date"),
    money_column="written_premium",
)

ENDORSEMENTS = InputSpec(
    name="endorsements",
    columns=(
        ("endorsement_id", "string"),
        ("policy_id", "string"),
        ("effective_date", "string"),
        ("transaction_type", "string"),
        ("premium_delta", "double"),
    ),
    key="endorsement_id",
    date_columns=("effective_date",),
    parent_column="policy_id",
)

PAYMENTS = InputSpec(
    name="payments",
    columns=(
        ("payment_id", "string"),
        ("policy_id", "string"),
        ("payment_date", "string"),
        ("amount", "double"),
        ("payment_method", "string"),
    ),
    key="payment_id",
    date_columns=("payment_date",),
    money_column="amount",
    parent_column="policy_id",
)

AGENTS = InputSpec(
    name="agents",
    columns=(
        ("agent_id", "string"),
        ("agent_name", "string"),
        ("commission_rate_bps", "double"),
    ),
    key="agent_id",
)

INPUTS: dict[str, InputSpec] = {s.name: s for s in (POLICIES, ENDORSEMENTS, PAYMENTS, AGENTS)}
INPUT_ORDER = ("policies", "endorsements", "payments", "agents")

# Columns that record where a row came from: file, bounded block of the file and position.
# Together they are the arrival order that decides which copy of a repeated key is the first.
SOURCE_FILE = "_src_file"
SOURCE_BLOCK = "_src_block"
SOURCE_POS = "_src_pos"
ORDER_COLUMNS = (SOURCE_FILE, SOURCE_BLOCK, SOURCE_POS)

MODEL_NAMES = (
    "stg_policies",
    "stg_endorsements",
    "stg_payments",
    "stg_agents",
    "policy_premium_transactions",
    "policy_cash_collections",
    "f_policy_metrics",
)
