from shopflow.operators.tasks import TaskParameters, load_task, task_parameters

SESSIONS = ("session_id string, age int, professional string, city string, sex string, "
            "search_keywords array<string>, click_category_ids array<bigint>")


def _sessions(spark):
    # Sessions and users made up for the test, with case, padding and null variants.
    return spark.createDataFrame([
        ("a", 10, "Engineer", "Lowbridge", "female", ["奶茶"], [12]),
        ("b", 50, "Teacher", " Lowbridge", "Female", ["RUNNING SHOES"], [45, 7]),
        ("c", None, None, None, None, [], []),
        ("d", 51, "engineer", "Farrow", "female ", ["running shoes", "x"], [101]),
    ], SESSIONS)


def _ids(df):
    return sorted(r["session_id"] for r in df.collect())


def test_task_parameters_take_first_elements(spark):
    tasks = spark.createDataFrame([
        (1, "session", '{"startDate":["2026-03-01"],"endDate":["2026-02-30"],"startAge":["x"],"endAge":["50"],'
                       '"professionals":["Engineer,Teacher"],"extra":["y"]}'),
        (2, "session", '{"startDate":[],"endDate":[""]}'),
        (3, "page", "not json"),
        (4, "page", None),
        (5, "page", "{}"),
    ], "task_id long, task_type string, task_param string")
    rows = {r["task_id"]: r for r in task_parameters(tasks).collect()}
    assert str(rows[1]["start_date"]) == "2026-03-01" and rows[1]["end_date"] is None
    assert rows[1]["start_age"] is None and rows[1]["end_age"] == 50
    assert rows[1]["professionals"] == "Engineer,Teacher"
    for i in (2, 3, 4, 5):
        assert all(rows[i][c] is None for c in rows[i].asDict() if c not in ("task_id", "task_type"))


def test_unknown_task_is_an_error(spark):
    import pytest

    tasks = spark.createDataFrame([(1, "session", "{}")], "task_id long, task_type string, task_param string")
    with pytest.raises(KeyError):
        load_task(tasks, 99)


def test_page_flow_needs_two_integer_pages():
    assert TaskParameters(task_id=1, target_page_flow="1,2,3").page_flow() == [1, 2, 3]
    assert TaskParameters(task_id=1, target_page_flow="2").page_flow() is None
    assert TaskParameters(task_id=1, target_page_flow="1,x").page_flow() is None


def test_parameters_with_text_after_the_object_are_invalid(spark):
    rows = [(1, "session", '{"startAge":["10"]}'), (2, "session", '{"startAge":["10"]} junk'), (3, "session", '{"startAge":["10"]},{}')]
    found = task_parameters(spark.createDataFrame(rows, "task_id long, task_type string, task_param string")).collect()
    assert [row["start_age"] for row in found] == [10, None, None]
