import gzip
import os

import pytest
from helpers import inputs

from coverledger.plans.jobs import run_raw_layer
from coverledger.schemas import PAYMENTS
from coverledger.sources.inputs import MissingColumnsError, load_inputs, read_csv_input
from coverledger.sources.tables import TableStore, replace_tables


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_csv_ingest_binds_by_name_and_keeps_text(spark, tmp_path):
    # Made-up rows for the test: columns out of order, a null token, quotes, commas and spaces.
    text = (
        "amount,payment_method,payment_id,policy_id,payment_date\n"
        '12.5,"x ""y"", z",T1,P1,2024-01-05\n'
        "NA, card ,T2,P1,\n"
        "3,Cheque,T3,NULL,2024-02-01\n"
    )
    _write_text(str(tmp_path / "payments" / "part-0.csv"), text)
    rows = read_csv_input(spark, str(tmp_path / "payments"), PAYMENTS).orderBy("_src_pos").collect()
    assert [(r.payment_id, r.policy_id, r.payment_date, r.amount, r.payment_method) for r in rows] == [
        ("T1", "P1", "2024-01-05", 12.5, 'x "y", z'),
        ("T2", "P1", None, None, " card "),
        ("T3", None, "2024-02-01", 3.0, "Cheque"),
    ]


def test_csv_files_with_other_column_orders(spark, tmp_path):
    # Made-up files: ids swapped between the files, one without the optional amount, one empty.
    folder = tmp_path / "pay ments"
    _write_text(str(folder / "a.csv"), "payment_id,policy_id,payment_date,amount,payment_method\nT1,P1,2024-01-05,1,card\n")
    _write_text(str(folder / "b.csv"), "policy_id,payment_id,payment_date,amount,payment_method\nP2,T2,2024-01-05,2,card\n")
    _write_text(str(folder / "c.csv"), "payment_id,policy_id,payment_date,payment_method\nT3,P3,2024-01-05,card\n")
    _write_text(str(folder / "d.csv"), "")
    with gzip.open(folder / "e.csv.gz", "wt") as f:
        f.write("amount,policy_id,payment_id,payment_date,payment_method\n4,P4,T4,2024-01-05,card\n")
    rows = read_csv_input(spark, str(folder), PAYMENTS).select("payment_id", "policy_id", "amount").collect()
    assert sorted(map(tuple, rows)) == [("T1", "P1", 1.0), ("T2", "P2", 2.0), ("T3", "P3", None), ("T4", "P4", 4.0)]


def test_csv_ingest_fails_on_text_in_numeric_column(spark, tmp_path):
    _write_text(str(tmp_path / "p" / "a.csv"), "payment_id,policy_id,payment_date,amount,payment_method\nT1,P1,2024-01-01,abc,card\n")
    with pytest.raises(Exception):
        read_csv_input(spark, str(tmp_path / "p"), PAYMENTS).collect()


def test_csv_ingest_requires_columns(spark, tmp_path):
    _write_text(str(tmp_path / "q" / "a.csv"), "payment_id,amount\nT1,1\n")
    with pytest.raises(MissingColumnsError):
        read_csv_input(spark, str(tmp_path / "q"), PAYMENTS)


def test_store_publishes_on_commit_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    store.write("t", df, "000000000000001-a")
    assert "t" not in store.current()
    replace_tables(store, {"t": df})
    assert store.read("t").count() == 2
    replace_tables(store, {"t": df.where("x = 1")})
    assert store.read("t").count() == 1
    store.register(["t"])
    assert spark.sql("SELECT count(*) AS n FROM t").first().n == 1


def test_raw_layer_with_missing_column_stores_nothing(spark, tmp_path):
    raw = inputs(spark)
    raw["policies"] = raw["policies"].drop("inception_date")
    store = TableStore(spark, str(tmp_path / "s"))
    with pytest.raises(Exception):
        run_raw_layer(spark, raw, store, "2025-01-01")
    assert store.current() == {}


def test_raw_layer_with_text_in_numeric_column_stores_nothing(spark, tmp_path):
    # Made-up CSV inputs; one payment amount is not a number.
    files = {
        "policies": "policy_id,insured_name,inception_date,expiration_date,line_of_business,written_premium,status,agent_id\n"
                    "P1,Acme,2024-01-01,2025-01-01,CP,100,active,A1\n",
        "endorsements": "endorsement_id,policy_id,effective_date,transaction_type,premium_delta\nE1,P1,2024-02-01,increase,5\n",
        "payments": "payment_id,policy_id,payment_date,amount,payment_method\nT1,P1,2024-02-01,abc,card\n",
        "agents": "agent_id,agent_name,commission_rate_bps\nA1,Ann,810\n",
    }
    for name, text in files.items():
        _write_text(str(tmp_path / "in" / name / "part-0.csv"), text)
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(Exception):
        run_raw_layer(spark, load_inputs(spark, str(tmp_path / "in"), fmt="csv"), store, "2025-01-01")
    assert store.current() == {}


def test_failed_run_removes_its_folders_and_old_versions_are_listed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = replace_tables(store, {"t": df})["t"]
    with pytest.raises(ValueError), store.run() as run_id:
        stopped = store.write("t", df, run_id)
        raise ValueError
    assert not os.path.exists(stopped)
    buckets = store.write_bucketed("b", df, "000000000000001-a", "x", 4)
    store.commit("000000000000001-a", {"b": list(buckets.values())})
    assert store.unused_folders(0) == []
    replace_tables(store, {"t": df})
    assert [p.split(":")[-1] for p in store.unused_folders(0)] == [first] and os.path.exists(first)
    assert store.unused_folders(3600) == []


def test_empty_table_in_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.write_bucketed("b", spark.createDataFrame([], "x int"), "000000000000001-a", "x", 4) == {}


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    from coverledger.sources.tables import TableStore, replace_tables

    store = TableStore(spark, str(tmp_path / "store"))
    replace_tables(store, {"numbers": spark.range(3)})
    files = store.read("numbers").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
