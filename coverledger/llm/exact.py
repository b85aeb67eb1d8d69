"""Exact duplicate removal by sorting the contents of documents.

Sampled splitters range-partition the normalised texts, each partition is sorted on the whole
text by Spark's spilling sort, so equal texts lie side by side, and neighbours are compared in
full. Splitters hold a short prefix and a hash instead of whole texts, which keeps the sample
small; the comparison never relies on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.llm.tables import stored

SPLITTER_CHARS = 32
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    ``keep`` names which id of a group stays, "smallest" or "largest". Rows that repeat an id and
    a text each keep their row and share the decision. A null id stays only where its group has
    no other id, and then ``kept`` is true. An empty table gives an empty result. Other columns
    of ``docs`` are ignored, whatever their names.

    A text with more copies than a quarter of an average partition is sorted in slices, whose
    results (a few numbers each) are then combined.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    body = docs.select(
        F.col(id_col).alias("doc_id"),
        F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, UPPER.lower()).alias("body"),
    ).withColumn("digest", F.xxhash64("body"))
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(1000, docs.count() // slices)
    # Fewer than ``slices`` texts can have more than ``slice_rows`` copies: safe to broadcast.
    hot = (
        body.groupBy("digest").count().where(F.col("count") > slice_rows)
        .select("digest", F.ceil(F.col("count") / slice_rows).alias("slices"))
    )
    dealt = body.join(F.broadcast(hot), "digest", "left").select(
        "doc_id", "body", "digest",
        F.substring("body", 1, SPLITTER_CHARS).alias("head"),
        F.when(F.col("slices").isNotNull(), F.pmod(F.xxhash64("doc_id"), "slices")).alias("slice"),
    )
    equal = Window.partitionBy("head", "digest", "slice", "body")
    found = stored(
        dealt.repartitionByRange("head", "digest", "slice").select(
            "doc_id", "slice",
            best("doc_id").over(equal).alias("keep_id"),
            F.count(F.lit(1)).over(equal).alias("group_size"),
            F.sha2("body", 256).alias("text_sha256"),
        ),
        "exact-duplicates",
    )
    whole = (
        found.where(F.col("slice").isNotNull())
        .groupBy("text_sha256", "slice").agg(best("keep_id").alias("keep_id"), F.max("group_size").alias("size"))
        .groupBy("text_sha256").agg(best("keep_id").alias("all_keep"), F.sum("size").alias("all_size"))
    )
    keep_id = F.coalesce("all_keep", "keep_id")
    return found.join(F.broadcast(whole), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
