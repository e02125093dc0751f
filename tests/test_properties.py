"""Property checks of the id-list typing against a plain statement of the rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions.parsing import list_is_valid, parse_id_list

TOKENS = st.one_of(
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1).map(str),
    st.integers(min_value=2 ** 63, max_value=2 ** 70).map(str),
    st.sampled_from(["", " ", "x", "+7", "-0", "1 2", "1.0", "\t3", "00042", " 5 "]),
)
LISTS = st.lists(TOKENS, max_size=6).map(",".join)


def _rule(text):
    if text is None:
        return True, None
    tokens = [t.strip(" ") for t in text.split(",")]
    tokens = [t for t in tokens if t]
    valid = all(re.fullmatch(r"[+-]?[0-9]+", t) and -(2 ** 63) <= int(t) < 2 ** 63 for t in tokens)
    if not valid:
        return False, None
    return True, ([int(t) for t in tokens] or None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), LISTS), min_size=1, max_size=60))
def test_id_lists_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(list_is_valid(F.col("s")).alias("ok"), parse_id_list(F.col("s")).alias("ids")).collect()
    for text, row in zip(texts, got):
        valid, ids = _rule(text)
        assert row["ok"] == valid, text
        if valid:
            assert row["ids"] == ids, text
