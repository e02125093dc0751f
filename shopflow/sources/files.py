"""File formats: typed actions as JSON lines, as the legacy 0x01-delimited dump and as a
date-partitioned columnar table; ad clicks as delimited text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.parsing import is_integer
from shopflow.schemas import ACTIONS, RAW_ACTIONS

# Timestamps in JSON lines keep microseconds and an explicit UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_actions_json(actions: DataFrame, path: str) -> None:
    """Write typed actions as gzipped JSON lines, one folder per ``date``."""
    (
        actions.hint("rebalance", "date").write.mode("errorifexists")  # few files a day, a large day in several
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")  # field names make up most of a line
        .partitionBy("date")
        .json(path)
    )


def read_actions_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines actions written by ``write_actions_json`` with the declared schema."""
    return (
        spark.read.schema(ACTIONS)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
        .select(*ACTIONS.fieldNames())
    )


def read_raw_actions_json(spark: SparkSession, path: str) -> DataFrame:
    """The raw action log from JSON lines, with the declared raw schema (no inference)."""
    return spark.read.schema(RAW_ACTIONS).option("mode", "PERMISSIVE").json(path)


def read_delimited_actions(spark: SparkSession, path: str) -> DataFrame:
    """Raw actions from the legacy dump: 0x01-separated fields, no header or quoting, ``null`` for null."""
    return (
        spark.read.schema(RAW_ACTIONS)
        .option("sep", "\x01")
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "null")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_actions_by_date(actions: DataFrame, path: str) -> None:
    """Load a batch of typed actions into a date-partitioned Parquet table.

    Every date the batch holds is replaced whole; other dates are untouched,
    so loading the same batch again changes nothing.
    """
    (
        actions.hint("rebalance", "date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_actions_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the date-partitioned action table; a filter on ``date`` prunes folders."""
    return spark.read.schema(ACTIONS).parquet(path).select(*ACTIONS.fieldNames())


def read_ad_click_files(spark: SparkSession, path: str, sep: str = ",", unit: str = "seconds") -> DataFrame:
    """Ad clicks from text lines of time, province, city, user and ad, separated by ``sep``.

    Times count ``unit`` ("seconds" or "milliseconds") since the epoch.  There is no
    quoting: places are the exact text between separators.  Headers and other lines that
    are no click give no row.
    """
    to_time = {"seconds": F.timestamp_seconds, "milliseconds": F.timestamp_millis}[unit]
    digits = {"seconds": 12, "milliseconds": 15}[unit]  # all that a timestamp can hold
    fields = spark.read.text(path).select(F.split("value", f"\\Q{sep}\\E", -1).alias("f"))
    time, province, city, user, ad = (F.try_element_at("f", F.lit(i)) for i in range(1, 6))
    clicks = fields.where((F.size("f") == 5) & time.rlike(rf"^-?[0-9]{{1,{digits}}}\z") & is_integer(user) & is_integer(ad))
    ts = to_time(time.try_cast("bigint"))
    return clicks.select(
        ts.alias("ts"), F.to_date(ts).alias("date"), province.alias("province"), city.alias("city"),
        user.try_cast("bigint").alias("user_id"), ad.try_cast("bigint").alias("ad_id"))
