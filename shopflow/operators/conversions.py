"""Which ad click leads to a payment.

A payment belongs to its user's last ad click before it.  Clicks and payments of a
user form one line of time, cut into days: a payment looks back within its day, and
one row per user and day carries the last click over to later days.  So a very busy
user is spread over as many tasks as days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ad_conversions(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per clicked ad: its clicks, the payments credited to it and their distinct users.

    A payment is an action with paid categories and a user.  It goes to the user's latest
    click at or before it (of simultaneous ones, the one logged last), or to none.
    """
    payments = actions.where(F.col("pay_category_ids").isNotNull() & F.col("user_id").isNotNull())
    events = (
        clicks.select("user_id", F.col("ts").alias("at"), "log_offset", "ad_id")
        .union(payments.select("user_id", "action_time", F.lit(None), F.lit(None)))
        .withColumn("day", F.to_date("at"))
        .checkpoint()  # both logs are typed once
    )
    last = F.max_by("ad_id", F.when(F.col("ad_id").isNotNull(), F.struct("at", "log_offset")))
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("user_id", "day").agg(last.alias("last"))
        .select("user_id", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("carried"))
    )
    # payments come after clicks of the same instant
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("log_offset").asc_nulls_last())
    seen = F.last("ad_id", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    paid = F.col("ad_id").isNull()
    credited = (
        events.withColumn("seen", seen).join(carried, ["user_id", "day"])
        .select(F.coalesce("seen", "carried").alias("ad_id"), paid.alias("paid"), F.when(paid, F.col("user_id")).alias("payer"))
        .where(F.col("ad_id").isNotNull())
    )
    return credited.groupBy("ad_id").agg(
        F.count_if(~F.col("paid")).alias("click_count"),
        F.count_if("paid").alias("payment_count"),
        F.count_distinct("payer").alias("user_count"),
    )
