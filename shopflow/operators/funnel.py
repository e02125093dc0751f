"""Page flow: transitions between consecutive page views and hop conversion.

A transition pairs a page view with the view just before it in the same
session, by action time and then page id.  Pages are not filtered first, so
any page in between breaks a hop.  Hops of a target flow are counted
independently, so a conversion rate may exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.rounding import half_up_ratio
from shopflow.sinks.storage import store

# Width of the time chunks a session is split into for pairing page views.
CHUNK_SECONDS = 300


def pair_within_chunks(actions: DataFrame, keys: tuple[str, ...] = (), chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Every page view as ``to_page`` with the view before it in its session's time chunk, ``_chunk``, as ``from_page``."""
    chunk = F.floor(F.unix_seconds("action_time") / F.lit(chunk_seconds)).cast("long")
    views = actions.where(F.col("page_id").isNotNull()).select(
        *keys, "session_id", "action_time", "page_id", chunk.alias("_chunk"))
    in_chunk = Window.partitionBy(*keys, "session_id", "_chunk").orderBy("action_time", "page_id")
    return views.select(*keys, "session_id", "_chunk", "action_time", F.col("page_id").alias("to_page"),
                        F.lag("page_id").over(in_chunk).alias("from_page"))


def views_with_previous(actions: DataFrame, keys: tuple[str, ...] = (), chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """(session_id, action_time, from_page, to_page) for every page view; a session's first has no ``from_page``.

    Views are ordered by action time, then page id.  A session is split into chunks of
    ``chunk_seconds`` of action time, so one very long session is spread over many tasks
    instead of one.  The views, paired within their chunks, are stored; the first view of
    a chunk then gets the last page of the session's previous chunk, which moves one row
    per chunk.
    """
    part = [*keys, "session_id", "_chunk"]
    paired = store(pair_within_chunks(actions, keys, chunk_seconds), "page-views")
    tails = paired.groupBy(*part).agg(F.max(F.struct("action_time", "to_page")).alias("_last"))
    previous = F.lag(F.col("_last")["to_page"]).over(Window.partitionBy(*keys, "session_id").orderBy("_chunk"))
    stitch = tails.select(*part, previous.alias("_previous_page"))
    heads = (paired.where(F.col("from_page").isNull()).drop("from_page").join(stitch, part)
             .withColumnRenamed("_previous_page", "from_page"))
    return paired.where(F.col("from_page").isNotNull()).unionByName(heads).select(
        *keys, "session_id", "action_time", "from_page", "to_page")


def page_transitions(actions: DataFrame, keys: tuple[str, ...] = (), chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """(session_id, action_time, from_page, to_page) for every view but a session's first."""
    return views_with_previous(actions, keys, chunk_seconds).where(F.col("from_page").isNotNull())


def flow_steps(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """The hops of a page flow: (step, from_page, to_page), step 1..len-1."""
    rows = [(i + 1, int(a), int(b)) for i, (a, b) in enumerate(zip(flow, flow[1:]))]
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType(), False),
            T.StructField("from_page", T.LongType(), False),
            T.StructField("to_page", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _hop_counts(transitions: DataFrame, steps: DataFrame) -> DataFrame:
    # The distinct hops of the flow (a handful of rows) filter the transitions
    # through a broadcast join before counting; hops with no transition get 0.
    pairs = steps.select("from_page", "to_page").distinct()
    matched = transitions.join(F.broadcast(pairs), ["from_page", "to_page"], "left_semi")
    counts = matched.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pv"))
    return steps.join(counts, ["from_page", "to_page"], "left").select(
        "step", "from_page", "to_page", F.coalesce("pv", F.lit(0)).cast("long").alias("pv")
    )


def page_split_counts(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Transitions matching each adjacent pair of ``flow``, zero included."""
    steps = flow_steps(transitions.sparkSession, flow)
    return _hop_counts(transitions, steps).select("from_page", "to_page", "pv")


def start_page_views(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Views (not sessions) of the flow's first page."""
    return actions.agg(F.count_if(F.col("page_id") == F.lit(int(flow[0]))).alias("pv"))


def page_convert_rates(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Each hop's pv and its rate: over the start page's views for hop 1, else over the previous hop."""
    steps = flow_steps(actions.sparkSession, flow)
    views = views_with_previous(actions)
    hops = _hop_counts(views, steps)
    start_pv = start_page_views(views.select(F.col("to_page").alias("page_id")), flow).scalar()
    # The hop table has len(flow) - 1 rows, so one small window orders it.
    previous = F.lag("pv").over(Window.orderBy("step"))
    divisor = F.when(F.col("step") == 1, start_pv).otherwise(previous)
    return hops.select(
        "step", "from_page", "to_page", "pv", half_up_ratio(F.col("pv"), divisor).alias("convert_rate")
    )


def page_transition_counts(transitions: DataFrame) -> DataFrame:
    """The page-to-page transition matrix with each pair's share of its source page."""
    counts = transitions.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pv"))
    leaving = F.sum("pv").over(Window.partitionBy("from_page"))
    return counts.select("from_page", "to_page", "pv", (F.col("pv") / leaving).alias("share"))


def format_rate(rate: F.Column) -> F.Column:
    """A rounded rate as text with one or two decimals and no trailing zero beyond one: 0.0, 0.5, 1.02."""
    fixed = rate.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(fixed, r"(\.[0-9])0$", "$1")


def funnel_report(rates: DataFrame) -> DataFrame:
    """Fold each task's hops into one text, ``1_2=0.13|2_3=0.95``, in step order."""
    hop = F.struct(
        F.col("step"),
        F.concat_ws("", F.col("from_page").cast("string"), F.lit("_"), F.col("to_page").cast("string"),
                    F.lit("="), format_rate(F.col("convert_rate"))).alias("text"),
    )
    return rates.groupBy("task_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(hop)), lambda h: h["text"]), "|").alias(
            "convert_rate")
    )
