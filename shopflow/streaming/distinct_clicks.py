"""Drops redelivered messages from the ad-click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import ads
from shopflow.sinks.versioned import VersionedTable
from shopflow.streaming.batches import for_each_batch

CLICK = ("ts", "province", "city", "user_id", "ad_id")


def start_distinct_clicks(messages: DataFrame, accepted: VersionedTable, checkpoint: str, trigger: dict | None = None):
    """Store every click once, with offset and arrival time of its first message.

    The first message is the one read in the earliest micro-batch, and in it the one with
    the lowest offset.  Streaming state keeps it with the time of its batch, however old.
    A click that a batch touches is new if its first message was read in that same batch;
    the new ones become the batch's part of ``accepted``.  Neither stored clicks nor the
    numbering of offsets matter, so the topic may have any number of partitions.  A batch
    that runs again after a stop keeps its time and writes the same part again.
    """
    clicks = ads.parse_ad_clicks(messages).withColumn("read_at", F.current_timestamp())
    first = F.min(F.struct("read_at", "log_offset", "arrival_time")).alias("first")
    firsts = clicks.groupBy(*CLICK).agg(first, F.max("read_at").alias("read_at"))

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first.read_at = read_at")
        accepted.write(new.select("first.log_offset", "first.arrival_time", *CLICK, F.to_date("ts").alias("date")), batch_id)

    return for_each_batch(firsts, step, checkpoint, trigger)
