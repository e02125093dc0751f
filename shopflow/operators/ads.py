"""Ad clicks: typing the message log, daily totals, leaders, trend and the blacklist.

A message is ``epoch_millis province city user_id ad_id`` separated by single
spaces.  Every count here is a keyed aggregation with map-side partial
aggregation, so a hot ad or user costs one merge per task, not one buffered
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import is_integer
from shopflow.schemas import AD_CLICKS
from shopflow.operators.ranking import rank_in_group

# Click times are epoch milliseconds of exactly 13 digits; other units are not guessed.
MILLIS_PATTERN = r"^[0-9]{13}\z"

CLICK_COLUMNS = ("log_offset", "arrival_time", "ts", "date", "province", "city", "user_id", "ad_id")
USER_AD_KEYS = ("date", "user_id", "ad_id")
AD_STAT_KEYS = ("date", "province", "city", "ad_id")


# White space dropped from both ends of a message before it is split.
WHITESPACE = " \t\n\x0b\f\r"


def _fields() -> Column:
    # btrim and a one-character split avoid regular expressions, so the
    # repeated evaluation of the fields stays cheap.
    return F.split(F.btrim(F.col("value"), F.lit(WHITESPACE)), " ")


def _split_messages(log: DataFrame) -> DataFrame:
    """Message columns plus the fields of the trimmed text, split once."""
    return log.select("log_offset", "topic_partition", "arrival_time", "value", _fields().alias("_f"))


def _parse_reason() -> Column:
    """Why a split message is malformed, or null when it parses."""
    f = [F.try_element_at(F.col("_f"), F.lit(i)) for i in range(1, 6)]
    return (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.size("_f") != 5, F.lit("field_count"))
        .when(~f[0].rlike(MILLIS_PATTERN), F.lit("time"))
        .when(~is_integer(f[3]), F.lit("user_id"))
        .when(~is_integer(f[4]), F.lit("ad_id"))
    )


def _click() -> Column:
    """The parsed fields of a well-formed message."""
    f = F.col("_f")
    ts = F.timestamp_millis(F.try_element_at(f, F.lit(1)).try_cast("bigint"))
    return F.struct(
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        F.try_element_at(f, F.lit(2)).alias("province"),
        F.try_element_at(f, F.lit(3)).alias("city"),
        F.try_element_at(f, F.lit(4)).try_cast("bigint").alias("user_id"),
        F.try_element_at(f, F.lit(5)).try_cast("bigint").alias("ad_id"),
    )


def parse_ad_clicks(log: DataFrame) -> DataFrame:
    """Typed clicks of the well-formed messages; redeliveries stay separate rows.

    ``ts`` is the click instant (epoch milliseconds, UTC) and ``date`` its UTC
    day; ``log_offset`` and ``arrival_time`` come from the message.  The text
    is split once; a generator emits the parsed fields of a well-formed
    message and nothing for a malformed one, while offset and arrival time
    pass through (and are pruned when unused).
    """
    click = _click()
    parsed = T.StructType([x for x in AD_CLICKS.fields if x.name not in ("log_offset", "arrival_time")])
    empty = F.array().cast(T.ArrayType(parsed))
    keep = F.when(_parse_reason().isNull(), F.array(click)).otherwise(empty)
    return _split_messages(log).select("log_offset", "arrival_time", F.inline(keep))


def parsed_or_malformed(log: DataFrame) -> DataFrame:
    """Every message once: parsed as ``accepted``, or as it is with the first reason as ``rejected``; the other is null."""
    checked = _split_messages(log).select("*", _click().alias("_click"), _parse_reason().alias("reason"))
    click = [F.col(name) if name in ("log_offset", "arrival_time") else F.col("_click")[name].alias(name) for name in CLICK_COLUMNS]
    message = ["log_offset", "topic_partition", "arrival_time", "value", "reason"]
    return checked.select(F.when(F.col("reason").isNull(), F.struct(*click)).alias("accepted"),
                          F.when(F.col("reason").isNotNull(), F.struct(*message)).alias("rejected"))


def malformed_ad_clicks(log: DataFrame) -> DataFrame:
    """Messages that do not parse, with their offset and the first reason.

    As in ``parse_ad_clicks``, a generator drops the others, so that each text is split once.
    """
    reason = _parse_reason()
    return _split_messages(log).select("log_offset", "topic_partition", "arrival_time", "value",
                                       F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"))


def ad_user_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day of the click, user, ad), redeliveries included."""
    return clicks.groupBy(*USER_AD_KEYS).agg(F.count(F.lit(1)).alias("click_count"))


def abusive_users(counts: DataFrame, threshold: int = 100) -> DataFrame:
    """Distinct users with more than ``threshold`` clicks on one ad in one day."""
    return counts.where(F.col("click_count") > F.lit(threshold)).select("user_id").distinct()


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the blacklist (an anti join on user_id)."""
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti").select(*CLICK_COLUMNS)


def lookup_click_totals(batch: DataFrame, totals: DataFrame) -> DataFrame:
    """For each (date, user, ad) of ``batch``, the stored total, 0 when absent."""
    keys = batch.select(*USER_AD_KEYS).distinct()
    return keys.join(totals.select(*USER_AD_KEYS, "click_count"), list(USER_AD_KEYS), "left").select(
        *USER_AD_KEYS, F.coalesce("click_count", F.lit(0)).cast("long").alias("click_count")
    )


def ad_stat(clicks: DataFrame) -> DataFrame:
    """Clicks per (day of the click, province, city, ad)."""
    return clicks.groupBy(*AD_STAT_KEYS).agg(F.count(F.lit(1)).alias("click_count"))


def province_top_ads(stat: DataFrame, n: int = 3) -> DataFrame:
    """Per (date, province), the ``n`` ads with most clicks summed over cities (ties by ad id)."""
    per_province = stat.groupBy("date", "province", "ad_id").agg(F.sum("click_count").alias("click_count"))
    order = (F.col("click_count").desc(), F.col("ad_id").asc())
    return rank_in_group(per_province, ["date", "province"], order, n, rank_col="_rank").select(
        "date", "province", "ad_id", "click_count"
    )


def province_top_ads_by_arrival_day(clicks: DataFrame, n: int = 3) -> DataFrame:
    """``province_top_ads`` of all clicks so far, as it stood after each arrival day.

    The leaders of a (date, province) are ranked anew only for the arrival days that
    touch it and carried over to the days up to the next such day.  Lists of days hold
    one entry per arrival day.
    """
    group = ["date", "province"]
    daily = clicks.groupBy(arrival_day().alias("since"), *group, "ad_id").agg(F.count("*").alias("clicks")).checkpoint()
    one_ad = Window.partitionBy(*group, "ad_id").orderBy("since")
    totals = daily.select(
        *group, "ad_id", "since", F.lead("since").over(one_ad).alias("until"),
        F.sum("clicks").over(one_ad.rowsBetween(Window.unboundedPreceding, 0)).alias("click_count"))
    touched = daily.groupBy(*group).agg(F.array_sort(F.collect_set("since")).alias("days"))

    def standing(days: Column) -> Column:
        return F.explode(F.filter(days, lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))))

    order = (F.col("click_count").desc(), F.col("ad_id").asc())
    counts = totals.join(touched, group).select(*group, "ad_id", "click_count", "days", standing(F.col("days")).alias("day"))
    leaders = rank_in_group(counts, ["day", *group], order, n, rank_col="_rank")
    following = F.try_element_at("days", F.array_position("days", F.col("day")).cast("int") + 1)
    every_day = daily.select(F.array_sort(F.collect_set("since"))).scalar()
    return (
        leaders.select(*group, "ad_id", "click_count", F.col("day").alias("since"), following.alias("until"), every_day.alias("all"))
        .select(standing(F.col("all")).alias("arrival_day"), *group, "ad_id", "click_count")
    )


def minute_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per one-minute bucket of ``ts`` and ad, as (date, hour, minute, ad_id, click_count)."""
    bucket = F.date_trunc("minute", F.col("ts"))
    counted = clicks.groupBy(bucket.alias("bucket"), "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    return counted.select(
        F.to_date("bucket").alias("date"),
        F.date_format("bucket", "HH").alias("hour"),
        F.date_format("bucket", "mm").alias("minute"),
        "ad_id",
        "click_count",
    )


def last_hour(clicks: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Clicks in the 60 one-minute buckets ending with ``as_of``'s bucket (default: the latest click's)."""
    if as_of is None:
        as_of = clicks.select(F.max("ts")).scalar()
    end = F.date_trunc("minute", as_of)
    return clicks.where(
        (F.col("ts") >= end - F.expr("INTERVAL 59 MINUTES")) & (F.col("ts") < end + F.expr("INTERVAL 1 MINUTE"))
    )


def ad_click_trend(clicks: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per-minute clicks per ad over the last hour of the data."""
    return minute_trend(last_hour(clicks, as_of))


def arrival_day(column: str = "arrival_time") -> Column:
    """The UTC day a message arrived: the batch it belongs to in a daily replay."""
    return F.to_date(F.col(column))


def dynamic_blacklist_by_day(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users banned when the log is replayed in daily batches of arrival, with their ban day.

    A user is banned after the first batch in which some (click day, ad)
    running count passes ``threshold``; banned users' later clicks are
    dropped, which cannot change that first crossing.  So each (user, click
    day, ad) is counted per arrival day, the daily counts accumulate in
    arrival order (at most one row per arrival day in each group), and the
    earliest crossing per user is the ban day.
    """
    daily = clicks.groupBy("user_id", "date", "ad_id", arrival_day().alias("batch_day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    running = F.sum("n").over(
        Window.partitionBy("user_id", "date", "ad_id").orderBy("batch_day").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    )
    crossed = daily.select("user_id", "batch_day", running.alias("running")).where(
        F.col("running") > F.lit(threshold))
    return crossed.groupBy("user_id").agg(F.min("batch_day").alias("banned_on"))


def message_tokens(value: str = "value") -> Column:
    """Non-empty space-separated pieces of a raw message, exact text."""
    return F.array_remove(F.split(F.col(value), " "), "")


def token_counts(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences of each message token per group of ``keys`` columns."""
    return (
        messages.select(*keys, F.explode(message_tokens()).alias("token"))
        .groupBy(*keys, "token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def slot_of(time_col: str, slide_s: int) -> Column:
    """Index of the ``slide_s``-second slot since the epoch holding the time."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_s * 1_000_000)).cast("long")


def slot_counts(df: DataFrame, time_col: str, key_col: str, slide_s: int) -> DataFrame:
    """Rows per (slot, key): the compact form sliding-window counts are derived from."""
    return df.groupBy(slot_of(time_col, slide_s).alias("slot"), F.col(key_col)).agg(
        F.count(F.lit(1)).alias("slot_count"))


def windows_from_slots(slots: DataFrame, key_col: str, length_s: int, slide_s: int,
                       count_col: str = "count") -> DataFrame:
    """Counts per (window, key) from per-slot counts (``slot``, key, ``slot_count``).

    Windows are ``length_s`` long and start at every multiple of ``slide_s``
    since the epoch; each holds ``window_start <= t < window_end``.  A slot
    counts in the ``length_s/slide_s`` windows up to the one that starts with it:
    it adds to the count of a key at the first of them and takes it away after
    the last.  Between two such changes all windows have the same count, so only
    changes are shuffled and sorted, by key and stretch of time, and the windows
    are spelled out last.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    per_window = length_s // slide_s
    stretch = 24 * per_window
    first, after = F.col("slot") - F.lit(per_window - 1), F.col("slot") + F.lit(1)
    part = lambda slot: F.floor(slot / F.lit(stretch)).cast("long")
    parts = slots.select(key_col, "slot_count", first.alias("_first"), after.alias("_after"),
                         F.explode(F.sequence(part(first), part(F.col("slot")))).alias("_stretch"))
    begin, end = F.col("_stretch") * F.lit(stretch), (F.col("_stretch") + F.lit(1)) * F.lit(stretch)
    changes = parts.select("_stretch", key_col, F.inline(F.array(
        F.struct(F.greatest("_first", begin).alias("_start"), F.col("slot_count").alias("_change")),
        F.struct(F.least("_after", end).alias("_start"), (-F.col("slot_count")).alias("_change")))))
    in_order = Window.partitionBy("_stretch", key_col).orderBy("_start")
    # changes at the same start share their running count; only the last of them reaches further
    runs = changes.select(key_col, "_start", F.lead("_start").over(in_order).alias("_next"),
                          F.sum("_change").over(in_order).alias(count_col))
    counted = runs.where((F.col("_next") > F.col("_start")) & (F.col(count_col) > 0)).select(
        key_col, count_col, F.explode(F.sequence(F.col("_start"), F.col("_next") - F.lit(1))).alias("_start"))
    start_ts = F.timestamp_micros(F.col("_start") * F.lit(slide_s * 1_000_000))
    return counted.select(
        start_ts.alias("window_start"),
        (start_ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(length_s))).alias("window_end"),
        key_col,
        F.col(count_col).cast("long").alias(count_col),
    )


def sliding_window_counts(df: DataFrame, time_col: str, key_col: str, length_s: int, slide_s: int,
                          count_col: str = "count") -> DataFrame:
    """Counts per (window, key) over sliding windows; see ``windows_from_slots``."""
    return windows_from_slots(slot_counts(df, time_col, key_col, slide_s), key_col, length_s, slide_s, count_col)
