"""Running click totals from the ad-click stream, kept in stored tables.

Counting keyed totals is Spark's own stateful streaming aggregation: the state
store keeps the running count of every key, update mode hands each micro-batch
only the keys it changed, and a ``foreachBatch`` sink merges those into the
stored table as a new version named by the batch id.  Daily totals are stored by
date, so a batch reads and writes only the dates it touches.  The checkpoint restores
both the source offsets and the state after a restart; merging the totals of a
replayed batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import ads
from shopflow.sinks.versioned import VersionedTable, increment, replace_groups, upsert
from shopflow.streaming.ad_click_job import AD_STAT, KEEP, PROVINCE_TOP, TREND, USER_AD_COUNTS, trend_last_hour
from shopflow.streaming.batches import for_each_batch, slots_in_state


def start_user_ad_counts(messages: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None):
    """Add each micro-batch's daily (user, ad) counts to the stored totals, once per batch id."""
    def step(batch: DataFrame, batch_id: int) -> None:
        increment(table, ads.ad_user_daily_counts(ads.parse_ad_clicks(batch)), ads.USER_AD_KEYS, batch_id)

    return for_each_batch(messages, step, checkpoint, trigger, mode="append")


def start_ad_stat(messages: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None,
                  lateness: str | None = None):
    """Keep daily (province, city, ad) totals in streaming state and upsert the changed ones.

    With ``lateness`` (for example ``"2 hours"``) clicks that arrived more
    than that after their click time, or claim to happen after they arrived, are
    dropped (one date far ahead would close all earlier days), and a watermark on the
    click time lets Spark evict the state of days that can no longer change.
    Messages arrive after their click and in arrival order, so no kept click
    is ever behind the watermark: eviction never loses a count, and the drop
    rule does not depend on how the stream is cut into batches.  Without
    ``lateness`` every late click still counts toward its own day.
    """
    clicks = ads.parse_ad_clicks(messages)
    if lateness:
        on_time = F.col("ts").between(F.col("arrival_time") - F.expr(f"INTERVAL {lateness}"), F.col("arrival_time"))
        clicks = clicks.where(on_time).withWatermark("ts", lateness)
        day = F.window("ts", "1 day")
        counts = clicks.groupBy(day, "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
        counts = counts.select(F.to_date(F.col("window.start")).alias("date"), "province", "city", "ad_id",
                               "click_count")
    else:
        counts = ads.ad_stat(clicks)

    def step(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, ads.AD_STAT_KEYS, batch_id)

    return for_each_batch(counts, step, checkpoint, trigger)


def start_province_top_ads(messages: DataFrame, leaders: VersionedTable, checkpoint: str, n: int = 3,
                           trigger: dict | None = None):
    """After each micro-batch, re-rank the leading ads of every (date, province) that it touched.

    Streaming state counts (date, province, ad), and a batch gets the running totals of the
    ads it touched.  Counts only grow, so an ad that leads now either led before or is among
    those: the stored leaders and the batch's totals are all that ranking needs.
    """
    clicks = ads.parse_ad_clicks(messages)
    counts = clicks.groupBy("date", "province", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))

    def step(batch: DataFrame, batch_id: int) -> None:
        group = ["date", "province"]
        before = leaders.read(parts=leaders.touched(batch)).join(batch.select(*group).distinct(), group, "left_semi")
        others = before.join(batch, [*group, "ad_id"], "left_anti")
        replace_groups(leaders, ads.province_top_ads(others.unionByName(batch), n), group, batch_id)

    return for_each_batch(counts, step, checkpoint, trigger)


def start_ad_click_trend(messages: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None):
    """Keep clicks per minute and ad for the hour up to the latest click.

    A minute that has fallen out of that hour never comes back, so a watermark of an hour
    evicts it from the streaming state, and it leaves the table as well.  Late clicks within
    the hour still count.
    """
    clicks = ads.parse_ad_clicks(messages).withWatermark("ts", "60 minutes")
    counts = clicks.groupBy(F.window("ts", "1 minute"), "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    keys = ["date", "hour", "minute", "ad_id"]

    def step(batch: DataFrame, batch_id: int) -> None:
        bucket = F.col("window.start")
        rows = batch.select(F.to_date(bucket).alias("date"), F.date_format(bucket, "HH").alias("hour"),
                            F.date_format(bucket, "mm").alias("minute"), "ad_id", "click_count")
        stored = table.read().join(rows, keys, "left_anti")
        table.write(trend_last_hour(stored.unionByName(rows)), batch_id)

    return for_each_batch(counts, step, checkpoint, trigger)


def start_sliding_ad_counts(messages: DataFrame, table: VersionedTable, checkpoint: str, slide_s: int = 10,
                            trigger: dict | None = None, lateness: str | None = None):
    """Keep clicks per (slide-wide slot of click time, ad) in streaming state, upserting changed slots.

    Sliding windows overlap ``length/slide`` times (360 for an hour sliding
    every ten seconds); keeping one count per slot instead of per window keeps
    the state and the per-batch work that much smaller.  ``sliding_ad_counts``
    derives the windows from the stored slots.

    With ``lateness`` (for example ``"2 hours"``) a slot leaves the state once it is that
    much older than the latest click, and clicks that come later still are dropped; without
    it every late click counts.  Stored slots stay, by day.
    """
    clicks = ads.parse_ad_clicks(messages)
    counts = slots_in_state(clicks, "ts", "ad_id", slide_s, lateness)

    def step(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, ["slot", "ad_id"], batch_id)

    return for_each_batch(counts, step, checkpoint, trigger)


def sliding_ad_counts(slots: DataFrame, length_s: int = 3600, slide_s: int = 10) -> DataFrame:
    """Clicks per ad in windows of ``length_s`` sliding every ``slide_s``, from stored slot counts."""
    return ads.windows_from_slots(slots, "ad_id", length_s, slide_s, "click_count")


# Ten-second slots in a day; stored slot counts are kept in parts of a day.
SLOTS_A_DAY = 8640
AD_SLOT_COUNTS = T.StructType([
    T.StructField("slot", T.LongType()), T.StructField("ad_id", T.LongType()),
    T.StructField("slot_count", T.LongType())])


def stored_tables(spark: SparkSession, root: str) -> dict[str, VersionedTable]:
    """Stored tables of the running-total streams under ``root``."""
    r = root.rstrip("/")
    return {
        "ad_user_click_count": VersionedTable(spark, f"{r}/ad_user_click_count", USER_AD_COUNTS, by="date", keep=KEEP),
        "ad_stat": VersionedTable(spark, f"{r}/ad_stat", AD_STAT, by="date", keep=KEEP),
        "ad_province_top3": VersionedTable(spark, f"{r}/ad_province_top3", PROVINCE_TOP, by="date", keep=KEEP),
        "ad_click_trend": VersionedTable(spark, f"{r}/ad_click_trend", TREND, keep=KEEP),
        "ad_slot_counts": VersionedTable(spark, f"{r}/ad_slot_counts", AD_SLOT_COUNTS, by=f"slot div {SLOTS_A_DAY}", keep=KEEP),
    }
