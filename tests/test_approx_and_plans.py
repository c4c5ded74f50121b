"""Error bounds of the approximate jobs, and the shape of the physical plans."""

from __future__ import annotations

import math

import pytest

from agora.operators import approx, audits, integrity, metrics, relations
from agora.sources.forum import load_forum


@pytest.fixture(scope="module")
def forum(spark, data_dir):
    return load_forum(spark, f"{data_dir}/sf0.01")


def test_distinct_followers_within_bounds(forum, duck):
    exact = dict(duck("sf0.01").execute(approx.APPROX_DISTINCT_FOLLOWERS_EXACT_SQL).fetchall())
    got = {r.question_id: r.approx_followers for r in approx.approx_distinct_followers(forum).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[q] - n) / n for q, n in exact.items()]
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)
    assert max(errors) <= 0.25 and min(got.values()) >= 1


def test_distinct_likers_within_five_percent(forum, duck):
    exact = duck("sf0.01").execute(approx.APPROX_DISTINCT_LIKERS_TOTAL_EXACT_SQL).fetchone()[0]
    got = approx.approx_distinct_likers_total(forum).collect()[0][0]
    assert abs(got - exact) <= 0.05 * exact


def test_percentile_ranks_within_half_a_percent(forum, duck):
    population = sorted(n for _, n in duck("sf0.01").execute(approx.APPROX_LIKES_POPULATION_SQL).fetchall())
    size = len(population)
    for row in approx.approx_likes_percentiles(forum).collect():
        first = population.index(row.num_likes) + 1
        last = size - population[::-1].index(row.num_likes)
        target = math.ceil(row.percentile * size)
        assert first - 0.005 * size <= target <= last + 0.005 * size


def test_heavy_followed_questions(forum, duck):
    counts = duck("sf0.01").execute(approx.APPROX_MOST_FOLLOWED_EXACT_SQL).fetchall()
    total = counts[0][2]
    got = {r.question_id: r.est_follows for r in approx.approx_most_followed(forum).collect()}
    assert {q for q, n, _ in counts if n >= total / 100} <= set(got)
    assert not {q for q, n, _ in counts if n < 0.9 * total / 100} & set(got)
    exact = {q: n for q, n, _ in counts}
    assert all(abs(got[q] - exact[q]) <= total / 1000 for q in got)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    lambda f: metrics.most_liked(f), lambda f: metrics.user_activity_summary(f),
    lambda f: metrics.question_engagement_summary(f), lambda f: metrics.top_questions_per_author(f),
    lambda f: metrics.co_liked_questions(f), lambda f: relations.followed_questions(f),
    lambda f: relations.reply_context(f), lambda f: integrity.integrity_report(f),
    lambda f: audits.orphan_edges(f), lambda f: audits.inactive_users(f),
    lambda f: approx.approx_distinct_followers(f),
]


@pytest.mark.parametrize("build", PLANNED)
def test_plans_stay_in_the_jvm_without_cartesian_products(forum, build):
    text = plan(build(forum))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_k_is_not_a_full_sort(forum):
    text = plan(metrics.karma_leaderboard(forum))
    assert "TakeOrderedAndProject" in text


def test_top_k_does_not_shuffle_question_text(forum):
    text = plan(metrics.most_liked(forum))
    assert "BroadcastHashJoin" in text
    shuffled = [line for line in text.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]
    assert not any("body" in line for line in shuffled)


def test_per_author_top_three_limits_before_the_shuffle(forum):
    text = plan(metrics.top_questions_per_author(forum))
    assert "WindowGroupLimit" in text
