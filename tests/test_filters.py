"""The browser filters: nothing given filters nothing, and each given one is exact."""

import datetime as dt

import pytest

from coverledger.plans import reports as R

# Made-up mart rows: id, inception, agent name, status, line.
ROWS = [
    ("P1", dt.date(2024, 1, 1), "Ana", "ACTIVE", "CP"),
    ("P2", dt.date(2024, 1, 31), "Ana", "EXPIRED", "GL"),
    ("P3", dt.date(2024, 2, 1), None, "ACTIVE", None),
]


@pytest.mark.parametrize("given,kept", [
    ({}, ["P1", "P2", "P3"]),
    ({"date_from": "2024-01-01", "date_to": "2024-01-31"}, ["P1", "P2"]),
    ({"date_from": "2024-02-01"}, ["P1", "P2", "P3"]),
    ({"date_to": "2024-01-01"}, ["P1", "P2", "P3"]),
    ({"agent_name": "Ana"}, ["P1", "P2"]),
    ({"status": "ACTIVE"}, ["P1", "P3"]),
    ({"line_of_business": "CP"}, ["P1"]),
    ({"status": "active"}, []),
    ({"agent_name": "Ana", "status": "EXPIRED", "line_of_business": "CP"}, []),
])
def test_filters(spark, given, kept):
    schema = "policy_id string, inception_date date, agent_name string, status string, line_of_business string"
    mart = spark.createDataFrame(ROWS, schema)
    assert sorted(r.policy_id for r in R.filtered_mart(mart, **given).collect()) == kept
