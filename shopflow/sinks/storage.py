"""Small file-system helpers over Hadoop's FileSystem, so paths may be on any
cluster store (HDFS, object stores) the session is configured for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import fresh_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` (parents included); other readers see it with all its ``text`` or not at all."""
    fs, jpath = _fs_path(spark, path)
    folder, _, name = path.rpartition("/")
    draft = _fs_path(spark, f"{folder}/.draft-{name}")[1]
    stream = fs.create(draft, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.rename(draft, jpath):
        raise OSError(f"could not create {path}")


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller created in this run."""
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)


# For rows of a megabyte or more.  Readers decode a whole row group at a time, and writers look at its size only after
# a hundred rows, so a task over a large file would hold hundreds of megabytes.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


def store(df: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Write rows once to a new folder under the shared checkpoint folder and read them back.

    For rows with several uses: each use reads only the columns it needs, and none of
    them, nor a lost executor, repeats the work behind the rows.  ``options`` go to the
    Parquet writer; see ``LARGE_ROWS``.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_accepted(rows: DataFrame, label: str, rejects: str, mode: str = "errorifexists") -> DataFrame:
    """Store rows with the columns ``accepted`` and ``rejected``, write the rejected ones to their own table, return the others.

    What lies behind ``rows`` runs once for both.
    """
    stored = store(rows, label)
    stored.where("rejected IS NOT NULL").select("rejected.*").write.mode(mode).parquet(rejects)
    return stored.where("accepted IS NOT NULL").select("accepted.*")
