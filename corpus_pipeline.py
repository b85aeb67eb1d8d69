"""From raw documents to packed training sequences, in stages that each store their result.

    corpus_pipeline.run(spark, "/data/corpus")

Every stage takes (spark, docs, data_dir) and returns the documents it keeps with their columns
as they were; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.llm import exact, near, packing, quality, queries
from coverledger.llm.tables import read_table, show_package_to_workers, stored
from coverledger.llm.token_counts import token_count
from coverledger.llm.tokens import tokenizer_file

NO_ID = -(2**63)


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are marked as kept; rows that are equal in all columns become one."""
    key = F.coalesce("doc_id", F.lit(NO_ID)).alias("_key")
    chosen = kept.where("kept").select(key).distinct()
    return docs.select("*", key).join(chosen, "_key", "left_semi").dropDuplicates().select(*docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language looks like that of trusted text."""
    return quality.judge(docs, queries.trusted_documents(spark, data_dir)).where("_good").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _keep(docs, exact.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return _keep(docs, near.near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mix by domain, language and source. No document is used twice, as copies were just removed."""
    show_package_to_workers(spark)
    size = token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return queries.mix_sources(docs, size, budget_share=0.8, epochs=1).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
