"""Stored tables that are replaced whole and atomically.

A run writes each table into a folder of its own, ``<root>/<name>/<run_id>``, and then records
one commit row per table under ``<root>/_commits/<run_id>``. Readers resolve a name through the
latest commit that lists it, so they see either the previous version or the new one, never a
half-written folder: a run that stops before its commit leaves nothing visible, and running it
again writes fresh folders and commits them. The commit record is itself a Spark write, whose
job commit publishes it as a whole, so this works on any file system Spark writes to.

A run that fails removes the folders it wrote. Folders of earlier runs are never removed here, as
readers may still use them: ``unused_folders`` lists those that no current table needs, for the
retention rules of the storage. A table may consist of several folders, to which a run adds one.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
BUCKET = "_bucket"

# Stored tables are written once and read often; this takes less room than Parquet's default.
COMPRESSION = "zstd"


def new_run_id() -> str:
    """Run ids sort by start time; the suffix keeps concurrent runs apart."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named Parquet tables under one root folder, replaced whole per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, list[str]] = {}

    def table_path(self, name: str, run_id: str) -> str:
        """The folder of one table version; an open run removes it again if it fails."""
        path = os.path.join(self.root, name, run_id)
        if run_id in self._written:
            self._written[run_id].append(path)
        return path

    def _folder(self, path: str):
        """A path and its file system, whichever storage it lies on."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    @contextmanager
    def run(self) -> Iterator[str]:
        """A new run id. If the block fails, the folders that it wrote under this id are removed."""
        run_id = new_run_id()
        self._written[run_id] = []
        try:
            yield run_id
        except BaseException:
            for path in self._written[run_id]:
                folder, files = self._folder(path)
                files.delete(folder, True)
            raise
        finally:
            del self._written[run_id]

    def write(self, name: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write one table version; it stays invisible until ``commit``."""
        path = self.table_path(name, run_id)
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_bucketed(self, name: str, df: DataFrame, run_id: str, key: str, buckets: int) -> dict[int, str]:
        """Write one version split into ``buckets`` folders by a hash of ``key``.

        Returns the folder of every bucket that received rows. A later version may reuse the
        folders of buckets it does not change (see ``commit``).
        """
        root = self.table_path(name, run_id)
        df.withColumn(BUCKET, bucket_of(F.col(key), buckets)).write.mode("overwrite").partitionBy(
            BUCKET
        ).parquet(root)
        written = self.spark.read.schema(df.schema).parquet(root).inputFiles()
        folders = {os.path.dirname(f) for f in written}
        return {int(d.rsplit(f"{BUCKET}=", 1)[1]): d for d in folders}

    def extend(self, name: str, df: DataFrame, run_id: str, most_folders: int = 100) -> list[str]:
        """The folders of a table with more rows: one is added, or all become one if there are too many."""
        folders = self.current_paths().get(name, [])
        if len(folders) < most_folders:
            return [*folders, self.write(name, df, run_id)]
        return [self.write(name, self.spark.read.parquet(*folders).unionByName(df), run_id)]

    def commit(self, run_id: str, tables: dict[str, str | list[str]]) -> None:
        """Publish the given table versions together; a table may consist of several folders."""
        if run_id in self._written:
            # From here on readers may hold these folders.
            self._written[run_id] = []
        rows = []
        for name, paths in sorted(tables.items()):
            for path in [paths] if isinstance(paths, str) else sorted(paths):
                rows.append((run_id, name, path))
        record = self.spark.createDataFrame(rows, "run_id string, table_name string, path string")
        record.coalesce(1).write.mode("overwrite").json(os.path.join(self.root, COMMITS, run_id))

    def committed(self, run_id: str) -> bool:
        """Whether a run has committed its tables."""
        try:
            path = os.path.join(self.root, COMMITS, run_id)
            return self.spark.read.schema("run_id string").json(path).limit(1).count() > 0
        except AnalysisException:
            return False

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema("run_id string, table_name string, path string").json(
                os.path.join(self.root, COMMITS, "*")
            )
        except AnalysisException:
            return self.spark.createDataFrame([], "run_id string, table_name string, path string")

    def current_paths(self) -> dict[str, list[str]]:
        """Folders of every table name, from the latest commit naming it."""
        rows = self.commits().collect()
        latest: dict[str, str] = {}
        for r in rows:
            if r["run_id"] > latest.get(r["table_name"], ""):
                latest[r["table_name"]] = r["run_id"]
        out: dict[str, list[str]] = {}
        for r in rows:
            if r["run_id"] == latest[r["table_name"]]:
                out.setdefault(r["table_name"], []).append(r["path"])
        return {k: sorted(v) for k, v in out.items()}

    def has(self, name: str) -> bool:
        return name in self.current_paths()

    def unused_folders(self, older_than_seconds: float = 7 * 86400) -> list[str]:
        """Version folders of earlier or stopped runs that no current table needs.

        Only folders of runs started over ``older_than_seconds`` ago are named, so that running
        jobs and readers of a recent version keep theirs.
        """
        # Each version folder is named by its run, also where a table keeps only parts of it.
        used = {name: {part for path in paths for part in path.split("/")} for name, paths in self.current_paths().items()}
        any_used = set().union(*used.values())
        root, files = self._folder(self.root)
        latest, found = int((time.time() - older_than_seconds) * 1000), []
        for table in files.listStatus(root) if files.exists(root) else []:
            name = table.getPath().getName()
            if name == COMMITS or not table.isDirectory():
                continue
            for version in files.listStatus(table.getPath()):
                run_id = version.getPath().getName()
                number = run_id.split("-")[0]
                # Run ids start with a time; the versions of a stream start with a batch number.
                started = int(number) if number.isdigit() and int(number) > 10**11 else version.getModificationTime()
                # What a run wrote beside its tables, such as a CSV report, is kept as long as any of them.
                if started <= latest and run_id not in used.get(name, any_used):
                    found.append(version.getPath().toString())
        return sorted(found)

    def current(self) -> dict[str, str]:
        """Committed folder of every single-folder table (the first folder of split ones)."""
        return {k: v[0] for k, v in self.current_paths().items()}

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths()
        if name not in paths:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        return self.spark.read.parquet(*paths[name])

    def register(self, names: list[str] | None = None) -> dict[str, str]:
        """Make committed tables readable by name and from SQL text in this session."""
        paths = self.current_paths()
        for name in paths:
            if names is not None and name not in names:
                continue
            self.read(name).createOrReplaceTempView(name)
        return {k: v[0] for k, v in paths.items()}


def bucket_of(key, buckets: int):
    """Bucket number of a key: a 64-bit hash modulo ``buckets`` (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def replace_tables(store: TableStore, tables: dict[str, DataFrame], run_id: str | None = None) -> dict[str, str]:
    """Write every table, then commit them together; returns the committed paths."""
    with store.run() as new_id:
        run_id = run_id or new_id
        paths = {name: store.write(name, df, run_id) for name, df in tables.items()}
        store.commit(run_id, paths)
    return paths
