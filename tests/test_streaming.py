"""Stream jobs replayed from small message files, compared with the batch answers."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.operators import ads
from shopflow.streaming.ad_click_job import AdClickStreamJob
from tests.test_ads import _clicks_for_blacklist

ONCE = {"availableNow": True}


def _land(spark, log, folder, days):
    """One Parquet file per arrival day, with increasing modification times."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for i, day in enumerate(days):
        staging = f"{folder}-staging/{i}"
        log.where(F.to_date("arrival_time") == F.lit(day)).coalesce(1).write.parquet(staging)
        part = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
                if s.getPath().getName().startswith("part-")][0]
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{i:03d}.parquet")
        fs.mkdirs(target.getParent())
        fs.rename(part, target)
        fs.setTimes(target, 1_000_000_000_000 + i * 1000, -1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    log = _clicks_for_blacklist(spark)
    job = AdClickStreamJob(spark, f"{scratch}/state")
    batch = log.where(F.to_date("arrival_time") == F.lit(dt.date(2026, 3, 1)))
    job.process_batch(batch, 0)
    before = _rows(job.read_user_counts())
    job.process_batch(batch, 0)
    assert _rows(job.read_user_counts()) == before


def test_messages_of_a_batch_are_split_once(spark, scratch, monkeypatch):
    splits, split = [], ads._split_messages
    monkeypatch.setattr(ads, "_split_messages", lambda log: splits.append(log) or split(log))
    job = AdClickStreamJob(spark, f"{scratch}/state")
    job.process_batch(_made_up_clicks(spark)[0], 0)
    assert len(splits) == 1
    assert job.read_ad_stat().count() > 0


def test_batch_retried_after_a_crash_counts_once(spark, scratch):
    log = _clicks_for_blacklist(spark)
    batch = log.where(F.to_date("arrival_time") == F.lit(dt.date(2026, 3, 1)))
    job = AdClickStreamJob(spark, f"{scratch}/state")
    # A first attempt that wrote the user totals and died before committing.
    job.user_counts.write(ads.ad_user_daily_counts(ads.parse_ad_clicks(batch)), 0)
    job.process_batch(batch, 0)
    assert _rows(job.read_user_counts()) == _rows(ads.ad_user_daily_counts(ads.parse_ad_clicks(batch)))


def _made_up_clicks(spark, count=600):
    """Made-up clicks of three hours and two days, some of them late, over four arrival days and two topic partitions."""
    import random

    from tests.rows import log_df

    source = random.Random(8)
    start = int(dt.datetime(2026, 3, 2, 22, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows, offsets = [], [0, 0]
    for i in range(count):
        day, partition = 1 + 4 * i // count, source.randrange(2)
        click = start + source.randrange(3 * 3600) * 1000
        text = rows[source.randrange(len(rows))][3] if i % 7 == 6 else f"{click} P{source.randrange(2)} C {i} {source.randrange(6)}"
        rows.append((offsets[partition], partition, f"2026-03-{day:02d} 12:00:00", text))
        offsets[partition] += 1
    return log_df(spark, rows), [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
