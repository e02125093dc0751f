"""The ad-click stream job: blacklist feedback, running totals, leaders and trend.

A streaming plan cannot hold a cycle, yet the blacklist a batch builds must
filter the next batch.  So every micro-batch runs one ``foreachBatch`` step
against stored tables, each a ``VersionedTable`` whose versions are batch ids:

1. skip the batch if its id is already committed;
2. type the messages once, set malformed ones aside and drop clicks of users banned so far;
3. add the accepted clicks to the daily user and ad totals, and ban every
   user whose total for some (day, ad) now passes the threshold;
4. add them to the daily province, city and ad totals and recompute the leaders
   of each touched (day, province) from the merged totals, replacing those groups;
5. add them to the per-minute trend, keeping the last hour;
6. write the job's commit marker for the batch, last.

Daily tables are stored by date: a batch reads and writes only the dates of its clicks.

Readers and a restarted job only trust versions up to the last committed
batch, so a batch that died half way is redone from the same inputs, and a
batch that was committed is never counted twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import ads
from shopflow.sinks import storage
from shopflow.sinks.versioned import VersionedTable, replace_groups
from shopflow.streaming.batches import for_each_batch

USER_AD_COUNTS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()), T.StructField("click_count", T.LongType())])
BLACKLIST = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("banned_on", T.DateType())])
AD_STAT = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType())])
PROVINCE_TOP = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("province", T.StringType()),
    T.StructField("ad_id", T.LongType()), T.StructField("click_count", T.LongType())])
TREND = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()), T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType())])
REJECTS = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])

TREND_KEYS = ("date", "hour", "minute", "ad_id")

# Versions that a stored stream table keeps: those of a batch under way, of the last one, and one more for slow readers.
KEEP = 3


def _add_counts(stored: DataFrame, batch: DataFrame, keys) -> DataFrame:
    both = stored.select(*keys, "click_count").unionByName(batch.select(*keys, "click_count"))
    return both.groupBy(*keys).agg(F.sum("click_count").cast("long").alias("click_count"))


def trend_last_hour(trend: DataFrame) -> DataFrame:
    """The stored minute counts of the 60 buckets ending with the latest one."""
    bucket = F.to_timestamp(F.format_string("%s %s:%s:00", F.col("date").cast("string"), "hour", "minute"))
    keyed = trend.withColumn("_bucket", bucket)
    as_of = keyed.select(F.max("_bucket")).scalar()
    return keyed.where(F.col("_bucket") >= as_of - F.expr("INTERVAL 59 MINUTES")).drop("_bucket")


@dataclass
class AdClickStreamJob:
    """State and step function of the ad-click stream job under ``root``."""

    spark: SparkSession
    root: str
    threshold: int = 100
    top_n: int = 3
    full: bool = True

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.user_counts = VersionedTable(self.spark, f"{r}/ad_user_click_count", USER_AD_COUNTS, by="date", keep=KEEP)
        self.blacklist = VersionedTable(self.spark, f"{r}/ad_blacklist", BLACKLIST, keep=KEEP)
        self.ad_stat = VersionedTable(self.spark, f"{r}/ad_stat", AD_STAT, by="date", keep=KEEP)
        self.trend = VersionedTable(self.spark, f"{r}/ad_click_trend", TREND, keep=KEEP)
        self.rejects = VersionedTable(self.spark, f"{r}/ad_click_rejects", REJECTS)
        self.province_top = VersionedTable(self.spark, f"{r}/ad_province_top3", PROVINCE_TOP, by="date", keep=KEEP)
        self.commits = f"{r}/_batches"

    def committed_batches(self) -> list[int]:
        return sorted(int(n) for n in storage.list_names(self.spark, self.commits) if n.isdigit())

    def last_committed(self) -> int | None:
        done = self.committed_batches()
        return done[-1] if done else None

    def _bound(self) -> int:
        committed = self.last_committed()
        return -1 if committed is None else committed

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw messages."""
        typed = ads.parsed_or_malformed(messages).persist()
        try:
            self._apply(typed, batch_id)
        finally:
            typed.unpersist()

    def _apply(self, typed: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of typed messages (the ``foreachBatch`` step).

        The stream stores them typed, so each output reads only its own columns.  The
        four independent outputs (totals and blacklist, ad totals and leaders, trend,
        rejects) are submitted from separate threads, so their Spark jobs run side by side.
        """
        committed = self.last_committed()
        if committed is not None and batch_id <= committed:
            return
        # Versions above the last committed batch belong to an attempt that
        # died before committing; -1 reads nothing when none is committed.
        last = -1 if committed is None else committed
        arrival = F.coalesce("accepted.arrival_time", "rejected.arrival_time")
        batch_day = typed.select(F.to_date(F.max(arrival))).first()[0]
        banned = self.blacklist.read(at_most=last)
        accepted = ads.exclude_blacklisted(typed.where("accepted IS NOT NULL").select("accepted.*"), banned)

        steps = [
            lambda: self._update_blacklist(accepted, banned, batch_day, last, batch_id),
            lambda: self.rejects.write(typed.where("rejected IS NOT NULL").select("rejected.*"), batch_id),
        ]
        if self.full:
            steps += [
                lambda: self._update_ad_stat(accepted, last, batch_id),
                lambda: self._update_trend(accepted, last, batch_id),
            ]
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()
        storage.touch(self.spark, f"{self.commits}/{batch_id}")

    def _add_clicks(self, table: VersionedTable, accepted: DataFrame, keys, last, batch_id: int) -> list[str]:
        """Add the clicks to the daily totals of ``table`` and return the days they touch.

        Clicks and stored totals are summed in one shuffle, whose tasks write the result.
        """
        days = table.touched(accepted)
        clicks = accepted.select(*keys, F.lit(1).cast("long").alias("click_count"))
        table.write(_add_counts(table.read(at_most=last, parts=days), clicks, keys), batch_id, days, last, gather=False)
        return days

    def _update_blacklist(self, accepted: DataFrame, banned: DataFrame, batch_day, last, batch_id: int) -> None:
        days = self._add_clicks(self.user_counts, accepted, ads.USER_AD_KEYS, last, batch_id)
        totals = self.user_counts.read(batch_id, parts=days)
        offenders = ads.abusive_users(totals, self.threshold).join(banned, "user_id", "left_anti")
        new_bans = offenders.select("user_id", F.lit(batch_day).cast("date").alias("banned_on"))
        self.blacklist.write(banned.unionByName(new_bans), batch_id)

    def _update_ad_stat(self, accepted: DataFrame, last, batch_id: int) -> None:
        days = self._add_clicks(self.ad_stat, accepted, ads.AD_STAT_KEYS, last, batch_id)
        group = ["date", "province"]
        changed = self.ad_stat.read(batch_id, parts=days).join(accepted.select(*group).distinct(), group, "left_semi")
        replace_groups(self.province_top, ads.province_top_ads(changed, self.top_n), group, batch_id, last)

    def _update_trend(self, accepted: DataFrame, last, batch_id: int) -> None:
        trend = _add_counts(self.trend.read(at_most=last), ads.minute_trend(accepted), TREND_KEYS)
        self.trend.write(trend_last_hour(trend), batch_id)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the streaming query over a raw message stream; returns the running query."""
        return for_each_batch(ads.parsed_or_malformed(messages), self._apply, checkpoint, trigger, mode="append")

    # Stored results, as of the last committed batch.
    def read_ad_stat(self) -> DataFrame:
        return self.ad_stat.read(at_most=self._bound())

    def read_user_counts(self) -> DataFrame:
        return self.user_counts.read(at_most=self._bound())

    def read_blacklist(self) -> DataFrame:
        return self.blacklist.read(at_most=self._bound())

    def read_province_top(self) -> DataFrame:
        return self.province_top.read(at_most=self._bound())

    def read_trend(self) -> DataFrame:
        return self.trend.read(at_most=self._bound())

    def read_rejects(self) -> DataFrame:
        return self.rejects.read_parts(at_most=self._bound())

