"""A key holding a third of all rows is split across tasks, not sent to one."""

from __future__ import annotations

import pytest

from agora.operators import metrics, relations
from tests.conftest import make_forum

SMALL_DATA_SETTINGS = {
    # Thresholds scaled down to test size: no broadcast, and a partition
    # counts as skewed from a few kilobytes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_DATA_SETTINGS}
    for k, v in SMALL_DATA_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_forum(spark):
    users = [(i, f"F{i}", f"L{i}") for i in range(1, 301)]
    questions = [(i, f"T{i}", None, 1 + i % 300) for i in range(1, 2001)]
    likes = [(1 + (k % 300), 1 + (k * 7) % 2000) for k in range(20000)]
    likes += [(1, 1 + k % 2000) for k in range(10000)]  # user 1 gives a third of all likes
    return make_forum(spark, users, questions, [], [], likes)


def test_hot_user_join_is_split(spark, skew_settings):
    forum = hot_forum(spark)
    df = relations.question_likers(forum)
    assert len(df.collect()) == 30000
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan


def test_hot_user_counts_are_exact(spark, skew_settings):
    forum = hot_forum(spark)
    counts = {r.question_id: r.num_likes for r in metrics.num_likes(forum).collect()}
    assert sum(counts.values()) == 30000
    assert counts[1] == sum(1 for k in range(20000) if 1 + (k * 7) % 2000 == 1) + 5
