import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopflow.operators import ads
from shopflow.operators.conversions import ad_conversions
from shopflow.operators.ingest import ingest_actions
from shopflow.sources.files import read_ad_click_files
from tests.rows import actions_df, log_df, raw_action

T0 = 1772323463292  # 2026-03-01 00:04:23.292 UTC


def _log(spark, values, arrivals=None):
    arrivals = arrivals or ["2026-03-01 00:05:00"] * len(values)
    return log_df(spark, [(i, 0, a, v) for i, (a, v) in enumerate(zip(arrivals, values))])


def test_parse_and_reject(spark):
    # Made-up messages covering each malformed shape.
    values = [f"{T0} Greywater Hollin 5000000552 6", f"  {T0} North East 7 8   ", f"{T0},a,b,1,2",
              f"{T0} a b u5 2", f"{T0} a b 1", "ping", "", None, f"{T0} a  b 1 2", f"{T0 // 1000} a b 1 2",
              "0 0 0 0 0"]
    log = _log(spark, values)
    parsed = {r["log_offset"]: r for r in ads.parse_ad_clicks(log).collect()}
    assert sorted(parsed) == [0, 1]
    assert parsed[0]["ts"] == dt.datetime(2026, 3, 1, 0, 4, 23, 292000)
    assert parsed[0]["date"] == dt.date(2026, 3, 1) and parsed[0]["province"] == "Greywater"
    assert parsed[1]["city"] == "East" and parsed[1]["ad_id"] == 8
    rejected = {r["log_offset"] for r in ads.malformed_ad_clicks(log).collect()}
    assert rejected == {2, 3, 4, 5, 6, 7, 8, 9, 10}


def test_threshold_is_strict(spark):
    counts = spark.createDataFrame([(dt.date(2026, 3, 1), 1, 1, 100), (dt.date(2026, 3, 1), 2, 1, 101),
                                    (dt.date(2026, 3, 2), 2, 3, 150)], "date date, user_id long, ad_id long, "
                                                                       "click_count long")
    assert [r[0] for r in ads.abusive_users(counts).collect()] == [2]


def _clicks_for_blacklist(spark):
    # Made-up click log: users that cross, touch or stay under the threshold on different arrival days.
    rows, offset = [], 0
    plan = [  # (user, ad, click day, arrival day, clicks)
        (1, 1, 1, 1, 60), (1, 1, 1, 2, 41),      # crosses 100 on arrival day 2
        (2, 1, 1, 1, 100), (2, 2, 1, 3, 100),    # never above 100
        (3, 5, 1, 1, 101), (3, 5, 1, 2, 500),    # banned day 1; later clicks dropped
        (4, 1, 1, 3, 30), (4, 1, 2, 3, 80), (4, 1, 1, 4, 71),  # crosses on day 4 for click day 1
    ]
    for user, ad, day, arrival, n in plan:
        for _ in range(n):
            ts = int(dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
            rows.append((offset, 0, dt.datetime(2026, 3, arrival, 13), f"{ts} P C {user} {ad}"))
            offset += 1
    return log_df(spark, rows)


def _brute_force_blacklist(clicks):
    banned, totals = {}, Counter()
    by_day = defaultdict(list)
    for c in clicks:
        by_day[c["arrival_time"].date()].append(c)
    for day in sorted(by_day):
        for c in by_day[day]:
            if c["user_id"] not in banned:
                totals[(c["date"], c["user_id"], c["ad_id"])] += 1
        for (_, user, _), n in totals.items():
            if n > 100 and user not in banned:
                banned[user] = day
    return banned


def test_dynamic_blacklist_matches_a_day_by_day_replay(spark):
    clicks = ads.parse_ad_clicks(_clicks_for_blacklist(spark))
    got = {r["user_id"]: r["banned_on"] for r in ads.dynamic_blacklist_by_day(clicks).collect()}
    assert got == _brute_force_blacklist(clicks.collect())
    assert got == {1: dt.date(2026, 3, 2), 3: dt.date(2026, 3, 1), 4: dt.date(2026, 3, 4)}


def test_sliding_windows_match_brute_force(spark):
    stamps = [T0, T0 + 5, T0 + 9_999, T0 + 10_000, T0 + 65_000, T0 + 600_000]
    log = _log(spark, [f"{t} p c 1 {1 + i % 2}" for i, t in enumerate(stamps)])
    got = {(r["window_start"], r["ad_id"]): r["count"]
           for r in ads.sliding_window_counts(ads.parse_ad_clicks(log), "ts", "ad_id", 60, 10).collect()}
    expected = Counter()
    for i, t in enumerate(stamps):
        slot = t // 10_000
        for start in range(slot - 5, slot + 1):
            expected[(dt.datetime.fromtimestamp(start * 10, dt.timezone.utc).replace(tzinfo=None), 1 + i % 2)] += 1
    assert got == dict(expected)


def test_windows_of_many_slots_match_brute_force(spark):
    source = random.Random(5)
    # before and after the epoch; "a" has clicks in almost every slot, "b" in few, and some slots come twice
    slots = [(slot, "a", source.randrange(1, 4)) for slot in range(-200, 200) if slot % 9]
    slots += [(source.randrange(-10**6, 10**6), source.choice(["b", None]), 1) for _ in range(30)] + slots[:40]
    expected = Counter()
    for slot, key, n in slots:
        for start in range(slot - 5, slot + 1):
            expected[start, key] += n
    found = ads.windows_from_slots(spark.createDataFrame(slots, "slot long, key string, slot_count long"), "key", 60, 10)
    seconds = found.select((F.unix_seconds("window_start") / 10).cast("long"), "key", "count",
                           F.unix_seconds("window_end") - F.unix_seconds("window_start")).collect()
    assert sorted(map(tuple, seconds), key=repr) == sorted(((*k, n, 60) for k, n in expected.items()), key=repr)


def test_windows_are_not_shuffled(spark):
    slots = spark.range(20).selectExpr("id * 1000 AS slot", "id % 7 AS key", "1L AS slot_count")
    plan = ads.windows_from_slots(slots, "key", 3600, 10)._jdf.queryExecution().executedPlan().toString()
    # the step that makes a row for each window comes after the last exchange, above it in the plan
    assert plan.index("Generate explode(sequence(_start") < plan.index("Exchange")


def test_trend_keeps_the_last_hour(spark):
    stamps = [T0, T0 + 59 * 60_000, T0 + 60 * 60_000, T0 + 61 * 60_000 + 5]
    log = _log(spark, [f"{t} p c 1 7" for t in stamps])
    got = sorted((r["hour"], r["minute"], r["click_count"]) for r in ads.ad_click_trend(ads.parse_ad_clicks(log))
                 .collect())
    assert got == [("01", "03", 1), ("01", "04", 1), ("01", "05", 1)]


def test_province_leaders_ties_by_ad(spark):
    stat = spark.createDataFrame([(dt.date(2026, 3, 1), "P", c, a, n) for c, a, n in
                                  (("x", 1, 2), ("y", 1, 2), ("x", 2, 4), ("x", 3, 4), ("x", 4, 1))],
                                 "date date, province string, city string, ad_id long, click_count long")
    got = [(r["ad_id"], r["click_count"]) for r in ads.province_top_ads(stat).orderBy("ad_id").collect()]
    assert got == [(1, 4), (2, 4), (3, 4)]


def test_leaders_stand_until_their_group_is_touched_again(spark):
    # Made-up clicks: province P on days 1 and 3, province Q on day 2 only.
    rows = [(1, "P", 5), (1, "P", 6), (1, "P", 6), (2, "Q", 9), (3, "P", 5), (3, "P", 5)]
    log = log_df(spark, [(i, 0, dt.datetime(2026, 3, day, 1), f"{T0} {province} c 1 {ad}") for i, (day, province, ad) in enumerate(rows)])
    top = ads.province_top_ads_by_arrival_day(ads.parse_ad_clicks(log), n=1)
    got = sorted((r["arrival_day"].day, r["province"], r["ad_id"], r["click_count"]) for r in top.collect())
    assert got == [(1, "P", 6, 2), (2, "P", 6, 2), (2, "Q", 9, 1), (3, "P", 5, 3), (3, "Q", 9, 1)]


def test_payments_go_to_the_last_click_before_them(spark):
    def at(text):
        return int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000)

    # Made-up clicks of users 1 and 2; clicks 1 and 2 share an instant.
    log = _log(spark, [f"{at('2026-03-01T10:00:00')} p c 1 7", f"{at('2026-03-02T10:00:00')} p c 1 8",
                       f"{at('2026-03-02T10:00:00')} p c 1 9", f"{at('2026-03-05T00:00:00')} p c 2 7"])
    paid = {"pay_category_ids": "3"}
    actions = ingest_actions(actions_df(spark, [
        raw_action(action_time="2026-03-01 09:59:59", **paid),  # before any click
        raw_action(action_time="2026-03-01 10:00:00", **paid),  # at the click: ad 7
        raw_action(action_time="2026-03-02 09:00:00", **paid),  # carried over from the day before: ad 7
        raw_action(action_time="2026-03-04 09:00:00", **paid),  # the one logged last: ad 9
        raw_action(action_time="2026-03-04 09:00:00"),          # no payment
        raw_action(user_id=3, **paid), raw_action(user_id=None, **paid),
    ]))
    got = sorted(tuple(r) for r in ad_conversions(ads.parse_ad_clicks(log), actions).collect())
    assert got == [(7, 2, 2, 1), (8, 1, 0, 0), (9, 1, 1, 1)]


def test_click_files_keep_places_exactly(spark, scratch):
    # Made-up lines, with a header, quotes, spaces, an empty place and lines that are no click.
    lines = ["timestamp,province,city,userid adid", '1772323463,"North, 1,2', '1772323463," North",,1,2', "x,a,b,1,2",
             "1772323463,a,b,u1,2", "1772323463,A,b ,-1,2", ""]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(scratch)
    got = {(r["province"], r["city"], r["user_id"]) for r in read_ad_click_files(spark, scratch).collect()}
    assert got == {('" North"', "", 1), ("A", "b ", -1)}
    ts = read_ad_click_files(spark, scratch, unit="milliseconds").first()["ts"]
    assert ts == dt.datetime(1970, 1, 21, 12, 18, 43, 463000)


def test_malformed_messages_are_split_once(spark, capsys):
    log = spark.createDataFrame([(1, 0, None, "made up message")], "log_offset long, topic_partition int, arrival_time timestamp, value string")
    found = ads.malformed_ad_clicks(log)
    found.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert [(row.log_offset, row.reason) for row in found.collect()] == [(1, "field_count")]
