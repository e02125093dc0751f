"""Versioned Parquet tables: every write is a new version, committed by a marker.

Plain Parquet has no MERGE, and a job must never overwrite the files it is
reading.  A ``VersionedTable`` therefore writes each new state to fresh folders
and, once the write has finished, drops a commit marker naming them.  Readers
take the newest committed version, so a writer that dies half way leaves no
trace in what is read, and a retried write goes to a new folder.

A table may be kept in parts, usually one for each date.  Its markers list one
folder for each part, so a batch writes only the parts it touches and the new
version goes on using the other folders.

Layout under the table root::

    data/<version>-<attempt>/             Parquet files of one version, or
    data/<version>-<attempt>/part=<part>/ those of each part it wrote
    _commits/<version>-<attempt>          marker, written last; lists part folders

An attempt name starts with its write time, so when a version was written
more than once (a retried batch) the latest attempt is the one read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sinks import storage


class VersionedTable:
    """A table whose states are numbered versions under ``root``.

    ``by`` is an SQL expression that gives each row's part, a date or a number.  ``keep``
    bounds how many versions stay: after a write, older ones that this object wrote are
    removed, with the folders that only they use.  So a reader has until ``keep`` more
    versions are written, and what earlier runs wrote is never removed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str | None = None, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.by = by
        self.keep = keep
        self._own: dict[str, list[str]] = {}  # markers written by this object, with the folders written for each

    def _commits(self) -> dict[int, str]:
        committed: dict[int, str] = {}
        for name in storage.list_names(self.spark, f"{self.root}/_commits"):
            version, _, _attempt = name.partition("-")
            if version.isdigit():
                committed[int(version)] = max(name, committed.get(int(version), ""))
        return committed

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(self._commits())

    def latest(self, at_most: int | None = None) -> int | None:
        """The newest committed version, optionally not above ``at_most``."""
        found = [v for v in self.versions() if at_most is None or v <= at_most]
        return found[-1] if found else None

    def _folders(self, marker: str) -> dict[str, str]:
        """Folder of each part of a committed version; a table without parts has one, named ``""``."""
        if self.by is None:
            return {"": marker}
        lines = storage.read_small(self.spark, f"{self.root}/_commits/{marker}").splitlines()
        return dict(line.split("\t") for line in lines)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None, at_most: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of ``version`` (default: the newest committed), optionally of some parts only; empty if none."""
        commits = self._commits()
        if version is None:
            version = max((v for v in commits if at_most is None or v <= at_most), default=None)
        folders = {} if version is None else self._folders(commits[version])
        return self._read(folders.values() if parts is None else [folders[part] for part in parts if part in folders])

    def read_parts(self, at_most: int | None = None) -> DataFrame:
        """All committed versions together, for tables whose versions are parts (one per batch)."""
        commits = self._commits()
        return self._read(folder for v in sorted(commits) if at_most is None or v <= at_most
                          for folder in self._folders(commits[v]).values())

    def touched(self, rows: DataFrame) -> list[str] | None:
        """The parts that ``rows`` belong to (None for a table without parts)."""
        if self.by is None:
            return None
        return [row[0] for row in rows.select(self._part()).distinct().collect()]

    def _part(self):
        return F.coalesce(F.expr(self.by).cast("string"), F.lit("none")).alias("part")

    def write(self, df: DataFrame, version: int, parts: Iterable[str] | None = None, at_most: int | None = None,
              gather: bool = True) -> None:
        """Write ``df`` as ``version`` and commit it.  Never touches earlier versions.

        With ``parts``, ``df`` replaces only those; the others stay as they are in the
        newest version (not above ``at_most``).  ``gather`` brings the rows of a part together
        first, for few files; rows that come from an aggregation can do without that shuffle.
        """
        name = f"{version:012d}-{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/{name}"
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.by is None:
            rows.write.parquet(path)
            listed, written = "", [name]
        else:
            base = None if parts is None else self.latest(at_most)
            folders = {} if base is None else self._folders(self._commits()[base])
            folders = {part: folder for part, folder in folders.items() if part not in set(parts)}
            rows = rows.withColumn("part", self._part())
            if gather:  # adaptive execution splits large parts
                rows = rows.hint("rebalance", "part")
            rows.write.partitionBy("part").parquet(path)
            found = [entry for entry in storage.list_names(self.spark, path) if entry.startswith("part=")]
            folders |= {entry.removeprefix("part="): f"{name}/{entry}" for entry in found}
            listed, written = "\n".join("\t".join(item) for item in sorted(folders.items())), [f"{name}/{entry}" for entry in found]
        storage.touch(self.spark, f"{self.root}/_commits/{name}", listed)
        self._own[name] = written
        if self.keep is not None:
            self._expire()

    def _expire(self) -> None:
        """Remove old versions written by this object, and their folders that no other version uses."""
        markers = [name for name in storage.list_names(self.spark, f"{self.root}/_commits") if name[:12].isdigit()]
        newest = set(sorted(self._commits().values())[-self.keep :])
        old = [name for name in markers if name in self._own and name not in newest]
        used = {folder for name in markers if name not in old for folder in self._folders(name).values()}
        for name in old:
            storage.remove_own(self.spark, f"{self.root}/_commits/{name}")
        for name, folders in list(self._own.items()):
            gone = [folder for folder in folders if folder not in used]
            for folder in gone:
                storage.remove_own(self.spark, f"{self.root}/data/{folder}")
            self._own[name] = [folder for folder in folders if folder in used]
            if not self._own[name] and name in old:
                storage.remove_own(self.spark, f"{self.root}/data/{name}")
                del self._own[name]


def upsert(table: VersionedTable, incoming: DataFrame, keys: Sequence[str], version: int, at_most: int | None = None) -> None:
    """Merge ``incoming`` into the table: new keys are inserted, known keys take the incoming row.

    Stored rows whose key the batch holds are dropped by an anti join and the batch is
    added, as one new version on top of the newest one (not above ``at_most``).  Of a table
    kept in parts, only those that the batch touches are read and written; the keys must
    determine a row's part.  Merging the same batch again gives the same rows.
    """
    incoming = incoming.select(*table.schema.fieldNames()).persist()
    try:
        parts = table.touched(incoming)
        kept = table.read(at_most=at_most, parts=parts).join(incoming.select(*keys).distinct(), list(keys), "left_anti")
        table.write(kept.unionByName(incoming), version, parts, at_most)
    finally:
        incoming.unpersist()


def add_counts(table: VersionedTable, incoming: DataFrame, keys: Sequence[str], version: int, at_most: int | None = None,
               count_col: str = "click_count") -> list[str] | None:
    """Add a batch of counts to the stored totals, as one new version; see ``upsert`` for ``at_most`` and parts.

    Returns the parts that the batch touches.
    """
    incoming = incoming.select(*keys, count_col).persist()
    try:
        parts = table.touched(incoming)
        both = table.read(at_most=at_most, parts=parts).select(*keys, count_col).unionByName(incoming)
        table.write(both.groupBy(*keys).agg(F.sum(count_col).alias(count_col)), version, parts, at_most)
    finally:
        incoming.unpersist()
    return parts


def increment(table: VersionedTable, incoming: DataFrame, keys: Sequence[str], batch_id: int,
              count_col: str = "click_count") -> bool:
    """Add a batch of counts into the stored totals once per batch id.

    The version number is the id of the last batch applied, so a batch whose
    id is not above it was already applied and is skipped.  Returns whether
    the batch was applied.
    """
    last = table.latest()
    if last is not None and batch_id <= last:
        return False
    add_counts(table, incoming, keys, batch_id, count_col=count_col)
    return True


def replace_groups(table: VersionedTable, incoming: DataFrame, group_keys: Sequence[str], version: int,
                   at_most: int | None = None) -> None:
    """Replace the stored rows of every group ``incoming`` holds; other groups stay.

    The result is one new version, so readers see all old groups or all new ones, also
    while the write runs and after one that dies half way.
    """
    upsert(table, incoming, group_keys, version, at_most)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; stored rows are never rewritten."""
    df.write.mode("append").parquet(path)


def tag_task(df: DataFrame, task_id: int) -> DataFrame:
    """Prefix the rows with a ``task_id`` column."""
    return df.select(F.lit(task_id).cast("long").alias("task_id"), *df.columns)
