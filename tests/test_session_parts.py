from pyspark.sql import functions as F

from shopflow.operators.categories import category_stats
from shopflow.plans import sessions as plan


def test_actions_of_kept_sessions_are_counted_in_bounded_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(plan, "ACTIONS_A_TASK", 100)
    ids = F.array().cast("array<bigint>")
    spark.range(4000).select(
        F.concat(F.lit("s"), F.col("id") % 800).alias("session_id"), F.col("id").alias("click_category_id"),
        ids.alias("order_category_ids"), ids.alias("pay_category_ids")).write.parquet(scratch)
    actions = spark.read.parquet(scratch)
    kept = actions.groupBy("session_id").agg(F.count("*").alias("step_length"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for sessions too many to broadcast
    try:
        counts = category_stats(plan.session_details(actions, plan.dealt_for_details(kept)), keys=("session_id",))
        parts = counts.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(part["count"] for part in parts) == 4000
    assert max(part["count"] for part in parts) < 300
