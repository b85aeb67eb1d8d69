"""Token ids in ORC files that can be read by stripe and pruned by document id.

Documents lie in ascending id order. ORC stores ids run-length encoded, with a row index and a
Bloom filter on the document id, so a reader can take single stripes in parallel and skip those
that can't hold the documents it wants.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverledger.llm.tables import text_rows
from coverledger.llm.tokens import encoder
from coverledger.llm.words import text_slices

END_ID = 2
STORE_SCHEMA = "doc_id long, row long, n_tokens long, ids array<int>"


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", stripe_bytes: int = 64 << 20, index_rows: int = 10_000,
) -> None:
    """Write each document's token ids followed by ``end_id`` to a new ORC folder.

    Null texts count as empty and hold the end id alone. Rows that repeat a document id are all
    stored, side by side; null ids come first. An empty table makes an empty store. Other columns
    are not stored.
    """

    def encode(batches):
        row = 0
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text"), 4 << 20):
                ids, firsts = encoder(tokenizer_path).encode(data, offsets)
                bounds = firsts + np.arange(len(firsts))
                values = pa.array(np.insert(ids, firsts[1:], end_id).astype("<i4"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(begin, end - begin),
                    "row": pa.array(np.arange(row, row + end - begin)),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds.astype("int32")), values),
                })
                row += end - begin

    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    (
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, STORE_SCHEMA)
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", index_rows)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, row, n_tokens, ids of a store; filters on doc_id skip stripes that can't match."""
    return spark.read.schema(STORE_SCHEMA).orc(path)


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        bounds = ids.offsets.to_numpy()
        raw = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "file": batch.column("file"), "row": batch.column("row"),
            "n_tokens": pa.array(np.diff(bounds).astype("int64")), "ids_crc32": pa.array(sums, pa.int64()),
        })


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from its stored ids: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in the store. The sums run inside each
    file; only one total per file meets in one place.
    """
    # Files are numbered in the order of the ids they hold.
    store = read_token_store(spark, path).withColumn("file", F.col("_metadata.file_name"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    earlier = (Window.unboundedPreceding, -1)
    files = store.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file",
        F.coalesce(F.sum("total").over(Window.orderBy(number, "file").rowsBetween(*earlier)), F.lit(0)).alias("file_start"),
    )
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(*earlier)
    return (
        store.select("doc_id", "file", "row", "ids")
        .mapInArrow(_checksums, "doc_id long, file string, row long, n_tokens long, ids_crc32 long")
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("file_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
