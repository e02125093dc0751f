import datetime as dt

from shopflow.operators.ingest import ingest_actions
from shopflow.sinks.versioned import VersionedTable, increment, replace_groups, upsert
from shopflow.sources import files
from tests.rows import actions_df, raw_action

KEYED = "k string, click_count long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_overwrites_known_keys_and_is_repeatable(spark, scratch):
    schema = spark.createDataFrame([], KEYED).schema
    table = VersionedTable(spark, scratch, schema)
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], KEYED), 0)
    incoming = spark.createDataFrame([("b", 5), ("c", 1)], KEYED)
    upsert(table, incoming, ["k"], 1)
    upsert(table, incoming, ["k"], 2)
    assert _rows(table.read()) == [("a", 1), ("b", 5), ("c", 1)]
    assert table.versions() == [0, 1, 2]
    assert _rows(table.read(0)) == [("a", 1), ("b", 2)]


def test_increment_once_per_batch(spark, scratch):
    schema = spark.createDataFrame([], KEYED).schema
    table = VersionedTable(spark, scratch, schema)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], KEYED)
    assert increment(table, batch, ["k"], 0)
    assert increment(table, batch, ["k"], 1)
    assert not increment(table, batch, ["k"], 1)
    assert _rows(table.read()) == [("a", 2), ("b", 4)]


def test_uncommitted_versions_are_not_read(spark, scratch):
    schema = spark.createDataFrame([], KEYED).schema
    table = VersionedTable(spark, scratch, schema)
    table.write(spark.createDataFrame([("a", 1)], KEYED), 0)
    spark.createDataFrame([("zzz", 9)], KEYED).write.parquet(f"{scratch}/data/000000000001-half-written")
    assert _rows(table.read()) == [("a", 1)]


def test_replace_groups_leaves_other_groups(spark, scratch):
    schema = "date date, province string, ad_id long, click_count long"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    table = VersionedTable(spark, f"{scratch}/leaders", spark.createDataFrame([], schema).schema)
    before = [(d1, "P", 1, 5), (d1, "Q", 1, 5), (d2, "P", 2, 1)]
    replace_groups(table, spark.createDataFrame(before, schema), ["date", "province"], 0)
    # files of a write that died before its commit
    spark.createDataFrame([(d1, "P", 8, 8)], schema).write.parquet(f"{table.root}/data/000000000001-half-written")
    assert _rows(table.read()) == before
    replace_groups(table, spark.createDataFrame([(d1, "P", 3, 9)], schema), ["date", "province"], 1)
    assert _rows(table.read()) == [(d1, "P", 3, 9), (d1, "Q", 1, 5), (d2, "P", 2, 1)]


def _odd_actions(spark):
    # Made-up rows with Unicode, padding, nulls and repeats.
    rows = [raw_action(search_keyword="奶茶  ", order_category_ids="1, 1,", action_time="2026-03-01 9:00:00"),
            raw_action(search_keyword="a\tb", date="2026-03-02", action_time="2026-03-02 23:59:59"),
            raw_action(search_keyword="a\tb", date="2026-03-02", action_time="2026-03-02 23:59:59"),
            raw_action(user_id=None, page_id=None, city_id=None, pay_product_ids="7")]
    return ingest_actions(actions_df(spark, rows))


def test_json_lines_round_trip(spark, scratch):
    actions = _odd_actions(spark)
    files.write_actions_json(actions, f"{scratch}/json")
    back = files.read_actions_json(spark, f"{scratch}/json")
    assert _rows(back.select(*actions.columns)) == _rows(actions)
    assert all(path.endswith(".json.gz") for path in back.inputFiles())


def test_load_by_date_replaces_dates(spark, scratch):
    actions = _odd_actions(spark)
    path = f"{scratch}/by_date"
    files.write_actions_by_date(actions, path)
    files.write_actions_by_date(actions.where("date = date'2026-03-02'"), path)
    assert _rows(files.read_actions_by_date(spark, path)) == _rows(actions)


def test_delimited_dump_reads_back(spark, scratch):
    from pyspark.sql import functions as F

    raw = actions_df(spark, [raw_action(search_keyword=" pad ", order_category_ids="1,2"),
                             raw_action(search_keyword=None, date="", action_time="null")])
    line = F.concat_ws("\x01", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in raw.columns])
    raw.select(line.alias("value")).write.text(f"{scratch}/dump")
    back = files.read_delimited_actions(spark, f"{scratch}/dump")
    assert _rows(ingest_actions(back)) == _rows(ingest_actions(raw))


def test_raw_json_lines_type_like_parquet(spark, scratch):
    raw = actions_df(spark, [raw_action(order_category_ids="1, 2,"), raw_action(date="2026/03/01"),
                             raw_action(search_keyword="奶茶", action_time="2026-03-01 9:00:00")])
    raw.write.json(f"{scratch}/raw")
    back = files.read_raw_actions_json(spark, f"{scratch}/raw")
    assert _rows(ingest_actions(back)) == _rows(ingest_actions(raw))


DAILY = "date date, k string, click_count long"


def _files(spark, table):
    """Data files below a table's root with their modification times."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{table.root}/data")
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    files = {}
    while found.hasNext():
        status = found.next()
        if status.getPath().getName().startswith("part-"):
            files[status.getPath().toString().partition("/data/")[2]] = status.getModificationTime()
    return files


def test_a_batch_writes_only_its_dates(spark, scratch):
    d1, d2, d3 = (dt.date(2026, 3, d) for d in (1, 2, 3))
    table = VersionedTable(spark, scratch, spark.createDataFrame([], DAILY).schema, by="date")
    table.write(spark.createDataFrame([(d1, "a", 1), (d2, "a", 2), (d2, "b", 3)], DAILY), 0)
    before = _files(spark, table)
    upsert(table, spark.createDataFrame([(d2, "b", 9), (d3, "c", 1)], DAILY), ["date", "k"], 1)
    after = _files(spark, table)
    assert before.items() <= after.items()
    assert {name.partition("part=")[2].partition("/")[0] for name in after.keys() - before.keys()} == {"2026-03-02", "2026-03-03"}
    assert _rows(table.read()) == [(d1, "a", 1), (d2, "a", 2), (d2, "b", 9), (d3, "c", 1)]
    assert _rows(table.read(parts=["2026-03-02", "2026-03-09"])) == [(d2, "a", 2), (d2, "b", 9)]
    assert _rows(table.read(0)) == [(d1, "a", 1), (d2, "a", 2), (d2, "b", 3)]
    # a batch without rows, and one on top of an older version
    assert increment(table, spark.createDataFrame([], DAILY), ["date", "k"], 2)
    upsert(table, spark.createDataFrame([(d1, "a", 5)], DAILY), ["date", "k"], 3, at_most=0)
    assert _rows(table.read(2)) == _rows(table.read(1))
    assert _rows(table.read(3)) == [(d1, "a", 5), (d2, "a", 2), (d2, "b", 3)]


def test_old_versions_are_removed_with_what_only_they_use(spark, scratch):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = spark.createDataFrame([], DAILY).schema
    earlier = VersionedTable(spark, scratch, schema, by="date")
    earlier.write(spark.createDataFrame([(d1, "a", 1)], DAILY), 0)
    table = VersionedTable(spark, scratch, schema, by="date", keep=2)
    increment(table, spark.createDataFrame([(d1, "a", 1), (d2, "b", 1)], DAILY), ["date", "k"], 1)
    for version in range(2, 6):
        increment(table, spark.createDataFrame([(d2, "b", 1)], DAILY), ["date", "k"], version)
    # what another writer stored stays
    assert table.versions() == [0, 4, 5]
    assert _rows(table.read()) == [(d1, "a", 2), (d2, "b", 5)]
    assert _rows(table.read(4)) == [(d1, "a", 2), (d2, "b", 4)]
    folders = {name.rpartition("/")[0][:12] + name.partition("part=")[2][:10] for name in _files(spark, table)}
    assert folders == {"0000000000002026-03-01", "0000000000012026-03-01", "0000000000042026-03-02", "0000000000052026-03-02"}
