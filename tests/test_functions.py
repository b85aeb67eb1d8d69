import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from coverledger.functions.categories import canonical_payment_method
from coverledger.functions.dates import implausible, month_label, parse_date
from coverledger.functions.money import collection_rate, to_cents


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_date_is_strict(spark):
    texts = ["2024-01-05", "2024", "2024/01/05", "2024-02-30", "2024-01-05 junk", " 2024-01-05",
             "", None, "1677-09-21", "1677-09-22", "2262-04-11", "2262-04-12", "9999-12-31", "not-a-date"]
    got = [r[0] for r in _one_col(spark, texts).select(parse_date(F.col("x"))).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None, None, None, None,
                   dt.date(1677, 9, 22), dt.date(2262, 4, 11), None, None, None]


def test_plausible_range_follows_as_of(spark):
    texts = ["1899-12-31", "1900-01-01", "2035-01-01", "2035-01-02", "9999-12-31", None]
    df = _one_col(spark, texts).select(implausible(parse_date(F.col("x")), "2025-01-01").alias("bad"))
    assert [r.bad for r in df.collect()] == [True, False, False, True, True, True]


def test_payment_methods(spark):
    texts = ["card", "Credit Card", "credit_card", "CC", "ach", "ACH Transfer", "bank_transfer",
             "check", "Cheque", "chk", "wire", " card", "Card ", None]
    got = [r[0] for r in _one_col(spark, texts).select(canonical_payment_method(F.col("x"))).collect()]
    assert got == ["CARD", "CARD", "CARD", "CARD", "ACH", "ACH", "ACH", "CHECK", "CHECK", "CHECK",
                   "WIRE", " CARD", "CARD ", None]


def test_cents_rounding(spark):
    df = _one_col(spark, [145.23000000000002, 0.1, 0.2, 1048.632, None], "double")
    got = [r[0] for r in df.select(to_cents(F.col("x"))).collect()]
    assert got == [Decimal("145.23"), Decimal("0.10"), Decimal("0.20"), Decimal("1048.63"), None]
    total = df.select(to_cents(F.col("x")).alias("c")).where(F.col("c") < 1).agg(F.sum("c")).first()[0]
    assert total == Decimal("0.30")


def test_collection_rate_zero_when_not_written(spark):
    df = spark.createDataFrame([(50.0, 100.0), (10.0, 0.0), (10.0, -5.0), (300.0, 100.0)], "c double, w double")
    got = [r[0] for r in df.select(collection_rate(F.col("c"), F.col("w"))).collect()]
    assert got == [50.0, 0.0, 0.0, 300.0]


def test_month_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date")
    assert df.select(month_label(F.col("d"))).first()[0] == "2024-03"


def test_dates_are_cast_and_still_strict(spark):
    from pyspark.sql import functions as F

    from coverledger.functions.dates import parse_date

    # Made-up texts that a plain cast would take for days.
    bad = [" 2024-01-01", "2024-01-01 ", "2024-01-01\n", "2024-1-1", "2024-01", "2024-02-30", "2024-01-01T0", "1677-09-21", "", None]
    df = spark.createDataFrame([(t,) for t in ["2024-02-29", *bad]], "t string").select(parse_date(F.col("t")).alias("d"))
    assert [str(r.d) for r in df.collect()] == ["2024-02-29"] + ["None"] * len(bad)
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString()
