"""Visit sessions: summaries, user attributes, length bands and sampling.

A session is the set of actions sharing a ``session_id``; there is no gap rule.
Summaries are one hash aggregation keyed by session, partially aggregated on
the map side, so a long session costs one merge rather than one buffered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.rounding import half_up_ratio
from shopflow.operators.labels import STEP_BANDS, VISIT_BANDS, band_label, in_band
USER_COLUMNS = ("age", "professional", "city", "sex")
SAMPLE_PARTS = 64  # tasks that can share the sampling of one hour


def session_summary(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: user, distinct keywords and categories, start, length, steps.

    ``user_id`` is the smallest non-null id; keyword and category arrays are
    distinct and sorted (keywords by code point), empty when nothing qualifies;
    ``visit_length`` is whole seconds from first to last action and
    ``step_length`` counts rows, repeats included.  Extra ``keys`` (such as
    ``task_id``) summarise each session once per key value.
    """
    first = F.min("action_time")
    last = F.max("action_time")
    return actions.groupBy(*keys, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        first.alias("start_time"),
        (F.unix_seconds(last) - F.unix_seconds(first)).alias("visit_length"),
        F.count(F.lit(1)).alias("step_length"),
    )


def sessions_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their user's age, profession, home city and sex.

    An inner join: sessions of unknown or missing users drop out.  The user
    table is joined by key and left to adaptive execution, which broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    user_attrs = users.select("user_id", *USER_COLUMNS)
    return sessions.join(user_attrs, "user_id", "inner").select(*sessions.columns, *USER_COLUMNS)


def session_length_labels(sessions: DataFrame) -> DataFrame:
    """Each session's visit-length and step-length band."""
    return sessions.select(
        "session_id",
        "visit_length",
        "step_length",
        band_label(F.col("visit_length"), VISIT_BANDS).alias("visit_label"),
        band_label(F.col("step_length"), STEP_BANDS).alias("step_label"),
    )


def _band_histogram(sessions: DataFrame, column: str, bands) -> DataFrame:
    # One global aggregation of per-band counters (partial on every task),
    # then the single row is turned into one row per band, empty bands kept.
    value = F.col(column)
    counts = sessions.agg(
        *[F.count_if(in_band(value, low, high)).alias(f"b{i}") for i, (_, low, high) in enumerate(bands)]
    )
    pairs = ", ".join(f"'{label}', b{i}" for i, (label, _, _) in enumerate(bands))
    return counts.selectExpr(f"stack({len(bands)}, {pairs}) as (bucket, session_count)")


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per visit-length band, all nine bands present."""
    return _band_histogram(sessions, "visit_length", VISIT_BANDS)


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step-length band, all six bands present."""
    return _band_histogram(sessions, "step_length", STEP_BANDS)


def ratio_columns() -> list[str]:
    return [f"visit_length_{label}_ratio" for label, _, _ in VISIT_BANDS] + [
        f"step_length_{label}_ratio" for label, _, _ in STEP_BANDS
    ]


def band_counters() -> list:
    """One ``count_if`` per visit-length and step-length band, named ``<band>_n``."""
    counters = []
    for label, low, high in VISIT_BANDS:
        counters.append(F.count_if(in_band(F.col("visit_length"), low, high)).alias(f"visit_length_{label}_n"))
    for label, low, high in STEP_BANDS:
        counters.append(F.count_if(in_band(F.col("step_length"), low, high)).alias(f"step_length_{label}_n"))
    return counters


def _ratios_from_counters(counted: DataFrame, keys: list[str]) -> DataFrame:
    d = F.col("session_count")
    ratios = [
        half_up_ratio(F.col(name.replace("_ratio", "_n")), d).alias(name) for name in ratio_columns()
    ]
    return counted.select(*keys, "session_count", *ratios)


def session_aggr_stat(sessions: DataFrame) -> DataFrame:
    """One row: session count and each band's share of it, rounded half up to 0.01."""
    counted = sessions.agg(F.count(F.lit(1)).alias("session_count"), *band_counters())
    return _ratios_from_counters(counted, [])


def sessions_per_hour(sessions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sessions by the UTC date and hour of their first action."""
    return (
        sessions.groupBy(*keys, F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def sample_quotas(strata: DataFrame, n: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (date, hour) quota of a sample of ``n`` sessions.

    Each of the D days gets an equal share, split over its hours in proportion
    to their sessions: raw quota ``n*c / (D*t)``.  Floors are topped up by one
    for the largest remainders, compared exactly, until they sum to ``n`` (ties by date, then hour)
    and each quota is capped at the stratum's size.  The strata table has at
    most 24 rows per day, so its global windows stay small.  Its columns are kept.
    """
    whole = Window.partitionBy(*keys)
    per_day = Window.partitionBy(*keys, "date")
    with_totals = strata.select(
        "*",
        F.sum("session_count").over(per_day).alias("day_total"),
        F.size(F.collect_set("date").over(whole)).cast("long").alias("days"),
    )
    numer = F.lit(n).cast("long") * F.col("session_count")
    denom = F.col("days") * F.col("day_total")
    floor_q = ((numer - F.pmod(numer, denom)) / denom).cast("long")
    # 36 decimal digits tell any two fractions with denominators below 10^18 apart
    digits = F.lit(10**18).cast("decimal(19,0)")
    over = denom.cast("decimal(19,0)")
    scaled = F.pmod(numer, denom).cast("decimal(19,0)") * digits
    remainder = F.struct(F.call_function("div", scaled, over), F.call_function("div", (scaled % over).cast("decimal(19,0)") * digits, over))
    ranked = with_totals.select(*strata.columns, floor_q.alias("floor_quota"), remainder.alias("remainder"))
    short = F.lit(n) - F.sum("floor_quota").over(whole)
    order = whole.orderBy(F.col("remainder").desc(), "date", "hour")
    return ranked.select(
        *strata.columns,
        F.least(
            F.col("floor_quota") + F.when(F.row_number().over(order) <= short, 1).otherwise(0),
            F.col("session_count"),
        ).alias("quota"),
    )


def sample_sessions(sessions: DataFrame, n: int = 100, seed: int = 0, keys: tuple[str, ...] = ()) -> DataFrame:
    """A repeatable stratified sample of ``n`` sessions by start date and hour.

    Within a stratum, sessions are taken in the order of a seeded hash of their
    id, which does not depend on partitioning, so a seed always gives the same
    sample.  ``keys`` samples every group of rows by itself.

    Sessions are read once.  Each hour is split into parts by that hash, so no hour is
    sorted in one task; a part hands on its size and its first ``n`` sessions, from which
    quotas and sample both follow.
    """
    columns = ["session_id", "start_time", "search_keywords", "click_category_ids"]
    keyed = sessions.select(
        *keys,
        *columns,
        F.to_date("start_time").alias("date"),
        F.hour("start_time").alias("hour"),
        F.xxhash64(F.lit(seed), "session_id").alias("_draw"),
    ).withColumn("_part", F.pmod("_draw", F.lit(SAMPLE_PARTS)))
    part = Window.partitionBy(*keys, "date", "hour", "_part")
    first = (
        keyed.withColumn("_size", F.count(F.lit(1)).over(part))
        .withColumn("_rank", F.row_number().over(part.orderBy("_draw", "session_id")))
        .where(F.col("_rank") <= n)
    )
    strata = first.groupBy(*keys, "date", "hour").agg(
        F.sum(F.when(F.col("_rank") == 1, F.col("_size"))).alias("session_count"),
        F.slice(F.sort_array(F.collect_list(F.struct("_draw", *columns))), 1, n).alias("_first"),
    )
    return (
        sample_quotas(strata, n, keys)
        .select(*keys, F.inline(F.slice("_first", F.lit(1), F.col("quota").cast("int"))))
        .drop("_draw")
    )
