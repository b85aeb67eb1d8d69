"""Small inputs built by the tests, with arrival order attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.schemas import INPUTS
from coverledger.sources.inputs import with_order

# Made-up policy and agent rows for the tests.
POLICY = ("P1", "Acme", "2024-01-01", "2025-01-01", "CP", 100.0, "active", "A1")
AGENT = ("A1", "Ann", 810.0)


def table(spark: SparkSession, name: str, rows: list[tuple], block_rows: int = 2) -> DataFrame:
    """Rows of input ``name`` in the given arrival order; tiny blocks exercise the split numbering."""
    spec = INPUTS[name]
    schema = ", ".join(f"{c} {t}" for c, t in spec.columns) + ", _pos long"
    df = spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)], schema)
    return with_order(df, "_pos", file_label=f"{name}.parquet", block_rows=block_rows).drop("_pos")


def inputs(spark, policies=None, endorsements=None, payments=None, agents=None) -> dict[str, DataFrame]:
    return {
        "policies": table(spark, "policies", policies if policies is not None else [POLICY]),
        "endorsements": table(spark, "endorsements", endorsements or []),
        "payments": table(spark, "payments", payments or []),
        "agents": table(spark, "agents", agents if agents is not None else [AGENT]),
    }
