"""What one task of the window measures has to hold, however long the topics are."""

import re

import pytest
from clickwatch.functions.decode import with_decoded
from clickwatch.operators import measures as ms
from clickwatch.plans import batch, reports
from clickwatch.plans import tables as tb


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_longer_topics_take_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tb, "TASK_BYTES", 2000, raising=False)
    assert tb.live_for_measures(spark, small_dir).rdd.getNumPartitions() > 20


@pytest.mark.parametrize("name", ["avg_click_gap", "user_window_measures"])
def test_events_are_shuffled_before_they_are_copied_to_windows(spark, small_dir, capsys, name):
    plan = _plan(getattr(batch, name)(spark, small_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == 2 and "Expand" not in plan


def test_arrivals_are_counted_before_they_are_copied_to_windows(spark, small_dir, capsys):
    """One shuffle brings copies of a record together, and one the events of a window."""
    plan = _plan(ms.window_measures(tb.live(spark, small_dir, ("uid", "ts", "broker_ts"), ("uid", "ts")), window_time="broker_ts"), capsys)
    assert plan.count("Exchange hashpartitioning") == 2


def test_a_payload_field_is_cast_once(spark, small_dir, capsys):
    """The filter of valid events refers to the timestamp several times; the lambda function is the parse's own cast."""
    plan = _plan(tb.topic_rows(spark, small_dir).transform(with_decoded).where("reason is null").select("ts"), capsys)
    assert plan.count("try_variant_get") - plan.count("lambdafunction") == 3


def test_arrivals_are_shuffled_before_they_are_copied_to_windows(spark, small_dir, capsys):
    plan = _plan(ms.window_measures(tb.live(spark, small_dir, ("uid", "ts", "broker_ts"), ("uid", "ts")), window_time="broker_ts"), capsys)
    assert "Expand" not in plan


def test_pairs_of_user_and_address_are_combined_before_any_shuffle(spark, small_dir, monkeypatch, capsys):
    plans = []

    def keep(df, purpose):
        plans.append(_plan(df, capsys))
        return df

    monkeypatch.setattr(reports, "stored", keep)
    reports.shared_ip_user_groups(spark, small_dir)
    assert plans[0].count("Exchange") == 1


@pytest.mark.parametrize("name", ["avg_click_gap_documented", "click_gap_anomalies"])
def test_longer_topics_spread_the_seconds_of_windows_over_more_tasks(spark, small_dir, monkeypatch, capsys, name):
    monkeypatch.setattr(ms, "TASK_BYTES", 2000, raising=False)
    plan = _plan(getattr(batch, name)(spark, small_dir), capsys)
    shuffles = re.findall(r"Exchange hashpartitioning\(.*?span#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert shuffles and int(shuffles[0]) > 20
