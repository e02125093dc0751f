"""Ad-click reports over a warehouse root, each a function of (spark, root).

They read the ad-click message log, type it (setting malformed messages
aside) and aggregate the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.config import configure, fresh_dir
from shopflow.operators import ads, ingest
from shopflow.operators.conversions import ad_conversions
from shopflow.sinks.storage import store_accepted
from shopflow.sources import tables


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return ads.parse_ad_clicks(tables.ad_click_log(configure(spark), root))


def parse_ad_clicks(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Typed clicks of the message log; malformed messages are written to a rejects table."""
    rows = ads.parsed_or_malformed(tables.ad_click_log(configure(spark), root))
    return store_accepted(rows, "ad-clicks", rejects_out or fresh_dir(spark, "ad-click-rejects"))


def ad_user_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per day, user and ad."""
    return ads.ad_user_daily_counts(_clicks(spark, root))


def abusive_users(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day."""
    return ads.abusive_users(ads.ad_user_daily_counts(_clicks(spark, root)), threshold)


def exclude_blacklisted(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Clicks of users not on the blacklist of abusive users."""
    clicks = _clicks(spark, root)
    return ads.exclude_blacklisted(clicks, ads.abusive_users(ads.ad_user_daily_counts(clicks), threshold))


def ad_stat(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per day, province, city and ad."""
    return ads.ad_stat(_clicks(spark, root))


def province_top_ads(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per day and province."""
    return ads.province_top_ads(ads.ad_stat(_clicks(spark, root)), n)


def ad_click_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute clicks per ad over the last hour of the data."""
    return ads.ad_click_trend(_clicks(spark, root))


def dynamic_blacklist_by_day(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Users banned when the log is replayed in daily arrival batches, with their ban day."""
    return ads.dynamic_blacklist_by_day(_clicks(spark, root), threshold)


def sliding_ad_counts(spark: SparkSession, root: str, length_s: int = 3600, slide_s: int = 10) -> DataFrame:
    """Clicks per ad in one-hour windows sliding every ten seconds, over click time."""
    return ads.sliding_window_counts(_clicks(spark, root), "ts", "ad_id", length_s, slide_s, "click_count")


def malformed_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the log that do not parse, with the first failing field."""
    return ads.malformed_ad_clicks(tables.ad_click_log(configure(spark), root))


def province_top_ads_by_arrival_day(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per day and province as they stood after each arrival day."""
    return ads.province_top_ads_by_arrival_day(_clicks(spark, root), n)


def ad_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per ad, and the payments and paying users credited to it as the last ad clicked before."""
    return ad_conversions(_clicks(spark, root), ingest.ingest_actions(tables.raw_actions(spark, root)))
