"""Numbering repeated keys in arrival order, without sending a hot key to one task.

``occurrence`` is a row's 1-based position among the rows that share its key (all NULL keys
count as one value), in arrival order. A plain ``row_number()`` over ``partitionBy(key)`` would
sort every copy of a key in one task; a key holding a third of the table would then stall the
job. Instead the rows are numbered inside each (key, file block), blocks being bounded slices of
a file, and each block's offset is the number of rows of that key in earlier blocks, computed
from one row per key and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverledger.schemas import ORDER_COLUMNS, SOURCE_BLOCK, SOURCE_FILE, SOURCE_POS

OCCURRENCE = "occurrence"


def null_safe_key(col: Column, prefix: str) -> list[Column]:
    """Two non-null columns that compare like the key with NULLs equal to each other."""
    return [
        F.coalesce(col.cast("string"), F.lit("")).alias(f"{prefix}_v"),
        col.isNull().alias(f"{prefix}_n"),
    ]


def text_key(col: Column) -> Column:
    """One non-null text per key value, NULL included."""
    return F.concat(F.when(col.isNull(), F.lit("-")).otherwise(F.lit("=")), F.coalesce(col.cast("string"), F.lit("")))


def key_hash(key: str) -> Column:
    """A number for each key. Forty bits tell nearly all keys apart and compress better in shuffles than all 64."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 24)


def with_occurrence(df: DataFrame, key: str, out: str = OCCURRENCE, source: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the row's position among rows with the same ``key`` in arrival order.

    Few keys repeat. A count of the keys' hashes alone finds those that do (and perhaps a few more,
    which does no harm), and only their rows are numbered; every other row is the first of its key.
    Numbers above one return to the rows by their place in the input, which no two rows share, so no
    key can crowd a task. ``source`` may name the input that ``df`` was made from, whose keys are
    cheaper to read.
    """
    rows = (df if source is None else source).select(key, *ORDER_COLUMNS)
    hashed = key_hash(key)
    hashes = rows.select(hashed.alias("_hash")).groupBy("_hash").count().where("count > 1")
    # Joined on another number than the one that was counted, so AQE can split a hot key.
    again = F.bitwise_not(hashed) == F.col("_again")
    # Few hashes repeat, so hashing them spares each task from sorting all of its rows.
    repeated = rows.join(hashes.select(F.bitwise_not("_hash").alias("_again")).hint("shuffle_hash"), again, "left_semi")
    places = {c: f"_at{c}" for c in ORDER_COLUMNS}
    numbers = _numbered(repeated, key, out).where(F.col(out) > 1).select(out, *[F.col(c).alias(a) for c, a in places.items()])
    same = [F.col(c) == F.col(a) for c, a in places.items()]
    # Few rows have such a number. Hashing those spares each task from sorting all of its rows.
    return df.join(numbers.hint("shuffle_hash"), same, "left").withColumn(out, F.coalesce(out, F.lit(1).cast("long"))).drop(*places.values())


def _numbered(df: DataFrame, key: str, out: str) -> DataFrame:
    """Number the rows of each key.

    One shuffle of the rows by (key, file, block) numbers rows inside each block and counts the
    block's rows. Only one row per (key, block) then travels to a second, narrow shuffle by key
    that turns counts into offsets; joining the offsets back on (key, file, block) reuses the
    first shuffle's partitioning, so the rows themselves move once.
    """
    kv, kn = "_occ_k_v", "_occ_k_n"
    base = df.select("*", *null_safe_key(F.col(key), "_occ_k"))
    block = [kv, kn, SOURCE_FILE, SOURCE_BLOCK]
    in_block = Window.partitionBy(*block)
    numbered = base.withColumn(
        "_occ_local", F.row_number().over(in_block.orderBy(SOURCE_POS))
    ).withColumn("_occ_n", F.count(F.lit(1)).over(in_block))
    earlier = Window.partitionBy(kv, kn).orderBy(SOURCE_FILE, SOURCE_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = numbered.where(F.col("_occ_local") == 1).select(
        *block, F.coalesce(F.sum("_occ_n").over(earlier), F.lit(0)).alias("_occ_off")
    )
    joined = numbered.join(offsets, block, "inner")
    return joined.withColumn(
        out, (F.col("_occ_off") + F.col("_occ_local")).cast("long")
    ).drop(kv, kn, "_occ_local", "_occ_n", "_occ_off")


def row_identity(df: DataFrame, dataset: str, key: str, occurrence: str = OCCURRENCE) -> DataFrame:
    """The (dataset, key_value, occurrence) triple that names an input row."""
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.col(key).cast("string").alias("key_value"),
        F.col(occurrence).cast("long").alias("occurrence"),
    )
