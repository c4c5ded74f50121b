"""Relations between jobs that must hold on any forum."""

from __future__ import annotations

from collections import Counter

import pytest

from agora.operators import metrics, relations
from agora.sources.forum import load_forum


@pytest.fixture(scope="module")
def forum(spark, data_dir):
    return load_forum(spark, f"{data_dir}/odd")


def test_like_counts_equal_liker_rows(forum):
    likers = Counter(r.question_id for r in relations.question_likers(forum).select("question_id").collect())
    counts = {r.question_id: r.num_likes for r in metrics.num_likes(forum).collect()}
    assert {q: n for q, n in counts.items() if n} == dict(likers)


def test_followers_and_followed_hold_the_same_pairs(forum):
    a = Counter((r.question_id, r.id) for r in relations.question_followers(forum).select("question_id", "id").collect())
    b = Counter((r.id, r.for_user_id) for r in relations.followed_questions(forum).select("id", "for_user_id").collect())
    assert a == b


def test_likers_and_liked_hold_the_same_pairs(forum):
    a = Counter((r.question_id, r.id) for r in relations.question_likers(forum).select("question_id", "id").collect())
    b = Counter((r.id, r.for_user_id) for r in relations.liked_questions(forum).select("id", "for_user_id").collect())
    assert a == b


def test_most_liked_without_limit_lists_every_liked_question(forum):
    every = metrics.most_liked(forum, -1).collect()
    liked = [r for r in metrics.num_likes(forum).collect() if r.num_likes]
    assert len(every) == len(liked)
    assert [r.num_likes for r in every] == sorted((r.num_likes for r in every), reverse=True)
    assert [(r.id, r.num_likes) for r in metrics.most_liked(forum, 10).collect()] == \
        [(r.id, r.num_likes) for r in every[:10]]
