from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators import categories as cat
from shopflow.operators.ingest import ingest_actions
from shopflow.operators.ranking import global_rank
from tests.rows import actions_df, raw_action

STATS = "category_id long, click_count long, order_count long, pay_count long"


def test_ranking_order_example(spark):
    stats = spark.createDataFrame([(1, 30, 35, 40), (2, 35, 30, 40), (3, 30, 38, 30), (4, 30, 38, 32)], STATS)
    ranked = {r["category_id"]: r["rank"] for r in cat.category_ranking(stats).collect()}
    assert [k for k, _ in sorted(ranked.items(), key=lambda kv: kv[1])] == [2, 4, 3, 1]
    top = cat.top_categories(stats, 3).orderBy("rank").collect()
    assert [r["category_id"] for r in top] == [2, 4, 3]


def test_global_rank_matches_a_window_under_any_partitioning(spark):
    rows = [(i, (i * 7) % 13, (i * 5) % 11, (i * 3) % 7) for i in range(1, 400)]
    stats = spark.createDataFrame(rows, STATS)
    expected = {r["category_id"]: r["r"] for r in stats.select(
        "category_id", F.row_number().over(Window.orderBy(*cat.category_order())).alias("r")).collect()}
    for parts in (1, 3, 17):
        got = {r["category_id"]: r["rank"] for r in global_rank(stats.repartition(parts), cat.category_order()).collect()}
        assert got == expected


def test_counts_include_repeats_and_zero_fill(spark):
    rows = [
        raw_action(session_id="a", click_category_id=1),
        raw_action(session_id="a", click_category_id=1, click_product_id=None),
        raw_action(session_id="b", order_category_ids="7,7", order_product_ids="1,2"),
        raw_action(session_id="b", pay_category_ids="7,1"),
        raw_action(session_id="b", pay_category_ids="7,1"),
    ]
    actions = ingest_actions(actions_df(spark, rows))
    stats = {r["category_id"]: (r["click_count"], r["order_count"], r["pay_count"])
             for r in cat.category_stats(actions).collect()}
    assert stats == {1: (2, 0, 2), 7: (0, 2, 2)}
    assert sorted(r[0] for r in cat.visited_categories(actions).collect()) == [1, 7]
    assert sorted(tuple(r) for r in cat.explode_order_category_ids(actions).collect()) == [("b", 7), ("b", 7)]


def test_top_sessions_break_ties_by_session_id(spark):
    clicks = spark.createDataFrame(
        [(1, f"s{i:02d}", 5 if i % 2 else 3) for i in range(25)], "category_id long, session_id string, click_count long")
    top = cat.top_sessions_per_category(clicks.repartition(4), 10).collect()
    ids = [r["session_id"] for r in sorted(top, key=lambda r: (-r["click_count"], r["session_id"]))]
    assert ids == [f"s{i:02d}" for i in range(1, 20, 2)]


def test_top_session_details_emit_each_action_once(spark):
    rows = [raw_action(session_id="a", click_category_id=1), raw_action(session_id="a", click_category_id=2)]
    actions = ingest_actions(actions_df(spark, rows))
    top = spark.createDataFrame([(1, "a", 1), (2, "a", 1)], "category_id long, session_id string, click_count long")
    assert cat.top_session_details(actions, top).count() == 2


def test_global_rank_of_many_rows_without_exchange_reuse(spark):
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select("id", F.xxhash64("id").alias("key"), F.lit("x").alias("other"))
        ranks = global_rank(rows, [F.col("key"), F.col("id")])
        found = ranks.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert tuple(found) == (300_000, 1, 300_000)
