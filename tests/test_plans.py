"""Physical-plan checks: one decode per line, no Python, pushed-down filters,
skew-safe first-sighting plans and no shuffle where none is needed."""

from __future__ import annotations

import re

from feedflow.operators import routing
from feedflow.operators.statuses import parse_lines, statuses
from feedflow.plans import feed, tables, topics
from feedflow.plans.layout import feed_path
from feedflow.sources.feed import read_feed_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_feed_line_is_decoded_once(spark, data_dir):
    # The full decode appears once, in a generator; the syntax check runs only
    # on the few lines the decode marks as corrupt.
    for df in (feed.feed_window_counts(spark, data_dir), feed.read_statuses(spark, data_dir)):
        plan = _optimized(df)
        assert len(re.findall(r"from_json\(StructField\(v,", plan)) == 1


def test_no_python_in_any_plan(spark, data_dir):
    for df in (
        feed.feed_window_counts(spark, data_dir),
        feed.extract_tweets(spark, data_dir),
        topics.window_counts(spark, data_dir),
        tables.orphan_retweet_originals(spark, data_dir),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_routing_needs_no_shuffle(spark, data_dir):
    from feedflow.schemas import FEED_LINE

    lines = spark.read.schema(FEED_LINE).parquet(feed_path(data_dir))
    msgs = routing.messages(statuses(parse_lines(lines)))
    assert "Exchange" not in _plan(msgs)


def test_the_plan_does_not_depend_on_the_number_of_splits(spark, data_dir):
    lines = read_feed_lines(spark, feed_path(data_dir))
    assert "Exchange" not in _plan(lines)


def test_first_sighting_combines_each_key_before_the_shuffle(spark, data_dir):
    plan = _plan(feed.feed_window_counts(spark, data_dir))
    exchange = plan.find("Exchange hashpartitioning(topic#")
    partial = plan.find("partial_min(struct(file_name")
    assert 0 < exchange < partial


def test_topic_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(topics.parse_tweet(spark, data_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,tweet)]" in plan


def test_window_counts_aggregate_before_the_shuffle(spark, data_dir):
    plan = _plan(tables.count_table_users(spark, data_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<id:bigint,created_at:timestamp>" in plan


def test_audits_combine_map_side_and_need_no_join(spark, data_dir):
    for df in (tables.orphan_tweet_authors(spark, data_dir), tables.orphan_retweet_originals(spark, data_dir)):
        plan = _plan(df)
        assert "partial_count" in plan and "partial_max" in plan
        assert "Join" not in plan
