"""Blacklist filtering of the click stream against a stored, changing list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopflow.operators import ads
from shopflow.schemas import AD_CLICKS
from shopflow.sinks.versioned import VersionedTable

BLACKLIST_USERS = T.StructType([T.StructField("user_id", T.LongType())])


def start_filter_blacklist(messages: DataFrame, blacklist_path: str, accepted: VersionedTable, checkpoint: str,
                           trigger: dict | None = None):
    """Drop clicks of blacklisted users, reading the stored list afresh for every micro-batch.

    A stream-static join would fix the list's files when the query starts;
    reading it inside ``foreachBatch`` picks up additions from the next batch
    on.  Each batch's accepted clicks are stored as that batch's part.
    """
    spark = messages.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        if batch_id in accepted.versions():
            return
        blacklist = spark.read.schema(BLACKLIST_USERS).parquet(blacklist_path)
        accepted.write(ads.exclude_blacklisted(ads.parse_ad_clicks(batch), blacklist), batch_id)

    trigger = trigger or {"processingTime": "2 seconds"}
    return (messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def accepted_clicks_table(spark, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/accepted_clicks", AD_CLICKS)
