"""Reading the four inputs with declared types and their arrival order.

Every input row carries three order columns taken at the scan, before any shuffle:
``_src_file`` (orders the files as their paths do), ``_src_block`` (a bounded slice of that file) and
``_src_pos`` (a position that grows in file order within the slice). Ordering by the three restores the order
in which rows arrived, which decides which copy of a repeated key is the first one. The block
bounds how many rows of one key a single task has to number (see operators.identity).
"""

from __future__ import annotations

import functools
import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.schemas import INPUT_ORDER, INPUTS, ORDER_COLUMNS, SOURCE_BLOCK, SOURCE_FILE, SOURCE_POS, InputSpec

# Rows per block of a Parquet file. A repeated key is numbered one block at a time, so this
# bounds the rows of a hot key that one task sorts.
DEFAULT_BLOCK_ROWS = 1 << 20

# Text that means "no value" in delivered CSV files; an unquoted empty field does too, while a
# quoted "" stays the empty string.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None")
NO_FIELD = "\u0000"


class MissingColumnsError(ValueError):
    """A delivered table lacks a column the jobs require."""


def _typed(df: DataFrame, spec: InputSpec, optional: tuple[str, ...] = ()) -> list[Column]:
    present = set(df.columns)
    missing = [c for c in spec.column_names if c not in present and c not in optional]
    if missing:
        raise MissingColumnsError(f"{spec.name}: missing required columns {missing}")
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
    return cols


def optional_columns(spec: InputSpec) -> tuple[str, ...]:
    """Columns a table may lack: the sign-checked money column is checked only when present."""
    return (spec.money_column,) if spec.money_column else ()


def file_order(files: list[str]) -> Column:
    """A short text that orders the rows of ``files`` as their paths do.

    Every row carries it through sorts and shuffles. In one folder the names decide, and of plain
    names only as many characters as tell neighbours apart.
    """
    folders, names = zip(*[f.rsplit("/", 1) for f in files]) if files else ((), ())
    if len(set(folders)) != 1:
        return F.col("_metadata.file_path")
    if not all(re.fullmatch(r"[A-Za-z0-9._=-]+", n) for n in names):
        return F.col("_metadata.file_name")
    names = sorted(names)
    shared = [len(os.path.commonprefix(pair)) for pair in zip(names, names[1:])]
    return F.substring(F.col("_metadata.file_name"), 1, max(shared, default=0) + 1)


def read_parquet_input(
    spark: SparkSession,
    path: str,
    spec: InputSpec,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Read one Parquet input, binding columns by name and recording file order."""
    raw = spark.read.parquet(path)
    cols = _typed(raw, spec, optional_columns(spec))
    pos = F.col("_metadata.row_index")
    return raw.select(
        *cols,
        file_order(raw.inputFiles()).alias(SOURCE_FILE),
        F.floor(pos / F.lit(block_rows)).cast("long").alias(SOURCE_BLOCK),
        pos.alias(SOURCE_POS),
    )


def _null_tokens(col: Column) -> Column:
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a folder in groups whose first lines are equal.

    Only those lines are read, through the storage that Spark itself reads from.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(uri: str) -> tuple[str, str]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        codec, stream = codecs.getCodec(file), file.getFileSystem(conf).open(file)
        try:
            content = codec.createInputStream(stream) if codec else stream
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8")).readLine(), file.toString()
        finally:
            stream.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for line, file in pool.map(header, sorted(spark.read.text(path).inputFiles())):
            # A file without any line has no rows either.
            if line is not None:
                groups.setdefault(line, []).append(file)
    return list(groups.values()) or [[path]]


def read_csv_input(
    spark: SparkSession,
    path: str,
    spec: InputSpec,
    multi_line: bool = False,
) -> DataFrame:
    """Read one headed CSV input with declared types.

    Columns bind by header name in any order, which may differ between the files of a folder;
    doubled quotes inside quoted fields are kept as one quote; leading and trailing spaces survive;
    unquoted empty fields and the NULL_TOKENS become NULL, a quoted "" stays empty text. A
    non-numeric value in a numeric column fails the job (ANSI cast). ``multi_line`` allows line
    breaks inside quoted fields, at the price of reading each file in one task.
    """
    frames = [_read_csv_files(spark, files, spec, multi_line) for files in files_by_header(spark, path)]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _read_csv_files(spark: SparkSession, files: list[str], spec: InputSpec, multi_line: bool) -> DataFrame:
    """Read files that share one header."""
    raw = (
        spark.read.option("header", "true")
        .option("nullValue", NO_FIELD)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .csv(files)
    )
    present = set(raw.columns)
    missing = [c for c in spec.column_names if c not in present and c not in optional_columns(spec)]
    if missing:
        raise MissingColumnsError(f"{spec.name}: missing required columns {missing}")
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(_null_tokens(F.col(name)).cast(dtype).alias(name))
    # A CSV split has no row index; the split start orders splits of one file and the
    # increasing id orders rows inside a split.
    return raw.select(
        *cols,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias(SOURCE_BLOCK),
        F.monotonically_increasing_id().alias(SOURCE_POS),
    )


def input_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(data_dir, name)


def load_inputs(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> dict[str, DataFrame]:
    """The four inputs found in ``data_dir`` (``<name>.parquet`` files or ``<name>`` CSV folders)."""
    out = {}
    for name in INPUT_ORDER:
        spec = INPUTS[name]
        if fmt == "parquet":
            out[name] = read_parquet_input(spark, input_path(data_dir, name), spec, block_rows)
        elif fmt == "csv":
            out[name] = read_csv_input(spark, input_path(data_dir, name, "csv"), spec)
        else:
            raise ValueError(f"unknown input format {fmt!r}")
    return out


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without the order columns."""
    return [c for c in df.columns if c not in ORDER_COLUMNS]


def with_order(df: DataFrame, order_col: str, file_label: str = "input", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Attach order columns to a DataFrame that already has its own arrival-order column."""
    pos = F.col(order_col).cast("long")
    return df.withColumn(SOURCE_FILE, F.lit(file_label)).withColumn(
        SOURCE_BLOCK, F.floor(pos / F.lit(block_rows)).cast("long")
    ).withColumn(SOURCE_POS, pos)
