"""Every report against the DuckDB statement of what it returns, over the sf0.001 tables."""

import pytest

from shopflow.plans import (
    ad_jobs,
    ad_sql,
    funnel_jobs,
    funnel_sql,
    session_jobs,
    session_sql,
)
from tests import compare


@pytest.mark.parametrize("query,sql", [(session_jobs.ingest_actions, session_sql.INGEST_ACTIONS_SQL),
                                       (session_jobs.session_summary, session_sql.SESSION_SUMMARY_SQL),
                                       (funnel_jobs.page_transitions, funnel_sql.PAGE_TRANSITIONS_SQL),
                                       (ad_jobs.parse_ad_clicks, ad_sql.PARSE_AD_CLICKS_SQL)])
def test_odd_tables(spark, data_dir, query, sql):
    root = f"{data_dir}/odd"
    problem = compare.diff(query(spark, root), compare.duck(root), sql)
    assert problem is None, problem
