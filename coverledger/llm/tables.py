"""Steps the operators share: reading text columns, storing intermediate tables, dealing rows out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import coverledger
from coverledger.session import fresh_work_dir


def show_package_to_workers(spark: SparkSession) -> None:
    """Let Python workers that were started elsewhere import this package."""
    workers, root = spark.sparkContext.environment, os.path.dirname(os.path.dirname(coverledger.__file__))
    paths = workers.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns doc_id and text of a table of documents, for a function that Python workers run."""
    show_package_to_workers(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: lost executors cost no earlier work, and branches that use the table
    don't compute it again.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deal(groups: int) -> Column:
    """A group number that spreads the rows of a stored table evenly, whatever their values."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long")
