"""Relational sources read over JDBC in parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import CITIES


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the integer column ``key``.

    The key's bounds come from one aggregate query pushed to the database;
    Spark then issues one ranged SELECT per partition, and the first and last
    ranges are open-ended, so no row is lost or read twice.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, min(num_partitions, hi - lo + 1))))
        .load()
    )


def load_city_info_jdbc(spark: SparkSession, url: str, table: str = "city_info", num_partitions: int = 4,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """The city-to-area lookup read over JDBC in parallel ranges of ``city_id``."""
    df = read_jdbc_ranges(spark, url, table, "city_id", num_partitions, properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CITIES.fields])


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                      batch_size: int = 1000) -> None:
    """Append result rows to a database table in JDBC batches."""
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size),
                                    **dict(properties or {})).mode("append").save()
