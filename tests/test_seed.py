"""Hand-worked answers on the seed forum and its edge cases."""

from __future__ import annotations

import pytest

from agora.operators import audits, integrity, metrics, relations
from tests.conftest import make_forum, rows, seed_forum


@pytest.fixture(scope="module")
def seed(spark):
    return seed_forum(spark)


def pairs(df, key, value):
    return sorted((r[0], r[1]) for r in df.select(key, value).collect())


def test_relations_on_seed(seed):
    assert pairs(relations.question_author(seed), "question_id", "id") == [(10, 1), (11, 1), (12, 2)]
    assert pairs(relations.reply_author(seed), "reply_id", "id") == [(1, 2), (2, 1), (3, 3), (4, 1), (5, 2), (6, 3)]
    assert pairs(relations.reply_question(seed), "reply_id", "id") == [(1, 10), (2, 10), (3, 10), (4, 12), (5, 12), (7, 12)]
    parent = {r.reply_id: r.id for r in relations.parent_reply(seed).collect()}
    # Reply 5 sits on question 12, its parent on question 10: matched on id alone.
    assert parent == {1: None, 2: 1, 3: 2, 4: None, 5: 3, 6: None, 7: None}
    assert pairs(relations.child_replies(seed), "reply_id", "id") == [(1, 2), (2, 3), (3, 5)]
    assert pairs(relations.question_followers(seed), "question_id", "id") == [(10, 3), (10, 3), (12, 1), (12, 3)]
    assert pairs(relations.followed_questions(seed), "for_user_id", "id") == [(1, 12), (3, 10), (3, 10), (3, 12)]
    assert pairs(relations.question_likers(seed), "question_id", "id") == [
        (10, 1), (10, 2), (10, 2), (10, 3), (12, 3), (13, 2)]
    assert pairs(relations.liked_questions(seed), "for_user_id", "id") == [
        (1, 10), (2, 10), (2, 10), (2, 13), (3, 10), (3, 12)]
    assert pairs(relations.first_liked_question(seed), "for_user_id", "id") == [(1, 10), (2, 10), (3, 10)]
    assert {tuple(r) for r in relations.reply_context(seed).collect()} == {
        (1, "Sharp knives", "Bo", "Birch", None), (2, "Sharp knives", "Ada", "Ames", 2),
        (3, "Sharp knives", "Cy", "Cole", 1), (4, "Wet stones", "Ada", "Ames", None),
        (5, "Wet stones", "Bo", "Birch", 3), (6, None, "Cy", "Cole", None), (7, "Wet stones", None, None, None)}


def test_counts_and_karma_on_seed(seed):
    assert pairs(metrics.num_likes(seed), "question_id", "num_likes") == [(10, 4), (11, 0), (12, 1), (13, 1)]
    # A like by a missing user is no counted like, but it still adds to karma.
    assert pairs(metrics.average_karma(seed), "user_id", "average_karma") == [(1, 2.0), (2, 2.0), (3, None)]
    assert {tuple(r) for r in metrics.karma_histogram(seed).collect()} == {(2, 2), (None, 1)}
    assert [tuple(r) for r in metrics.karma_leaderboard(seed, 5).collect()] == [
        (1, "Ada", "Ames", 2.0), (2, "Bo", "Birch", 2.0)]
    assert {tuple(r) for r in metrics.user_activity_summary(seed).collect()} == {
        (1, 2, 2, 1, 1, 4, 2.0), (2, 1, 2, 1, 3, 2, 2.0), (3, 0, 2, 3, 2, 0, None)}
    assert {tuple(r) for r in metrics.question_engagement_summary(seed).collect()} == {
        (10, "Ada", "Ames", 4, 2, 1, 3, 1), (11, "Ada", "Ames", 0, 0, 0, 0, 0),
        (12, "Bo", "Birch", 1, 2, 2, 3, 1), (13, None, None, 1, 0, 0, 0, 0)}


def test_rankings_on_seed(spark, seed):
    top = lambda df, count: [(r.id, r[count]) for r in df.collect()]
    assert top(metrics.most_liked(seed, 2), "num_likes") == [(10, 4), (12, 1)]
    assert top(metrics.most_liked(seed, -1), "num_likes") == [(10, 4), (12, 1), (13, 1)]
    assert top(metrics.most_followed(seed, 3), "num_followers") == [(10, 2), (12, 2)]
    assert top(metrics.most_replied_questions(seed), "num_replies") == [(10, 3), (12, 3)]
    assert top(metrics.most_active_repliers(seed, 2), "num_replies") == [(1, 2), (2, 2)]
    assert rows(metrics.top_questions_per_author(seed)) == [(1, 1, 10, 4), (1, 2, 11, 0), (2, 1, 12, 1)]
    liked = seed_forum(spark, extra_likes=[(1, 12)])
    assert rows(metrics.co_liked_questions(liked, min_common=2)) == [(10, 12, 2)]


def test_audits_on_seed(spark, seed):
    assert rows(audits.unanswered_questions(seed), "id") == [(11,), (13,)]
    assert rows(audits.unliked_questions(seed), "id") == [(11,)]
    assert rows(audits.inactive_users(seed_forum(spark, extra_users=[(4, "Di", "Dole")])), "id") == [(4,)]
    assert rows(audits.followers_without_like(seed)) == [(1, 12)]
    assert rows(audits.self_likes(seed)) == [(1, 10, 1)]
    assert rows(audits.cross_question_replies(seed)) == [(5, 12, 3, 10)]
    assert rows(audits.duplicate_edges(seed)) == [("question_follows", 3, 10, 2), ("question_likes", 2, 10, 2)]
    assert rows(audits.orphan_edges(seed)) == [("question_follows", 2, 99, "question", 1), ("question_likes", 9, 12, "user", 1)]


def test_integrity_catches_planted_violations(spark):
    forum = seed_forum(spark, extra_users=[(1, "Dup", "Licate")], extra_questions=[(20, None, None, 1)],
                       extra_follows=[(None, 10)])
    report = {(r.rule, r.table_name, r.column_name): r.violations
              for r in integrity.integrity_report(forum).collect()}
    assert len(report) == 21
    assert report[("primary_key", "users", "id")] == 2
    assert report[("not_null", "questions", "title")] == 1
    assert report[("not_null", "question_follows", "user_id")] == 1
    assert report[("foreign_key", "replies", "question_id")] == 1
    assert report[("foreign_key", "replies", "parent_id")] == 1
    assert report[("foreign_key", "replies", "user_id")] == 1
    assert report[("foreign_key", "questions", "user_id")] == 1
    assert sum(report.values()) == 10
    assert rows(integrity.check_primary_key(forum)) == [("users", 1, 2)]
    blocked = integrity.publishable(integrity.integrity_report(forum)).count()
    assert blocked == 3


def test_empty_tables_give_no_rows_with_schemas(spark):
    empty = make_forum(spark)
    assert metrics.most_liked(empty).count() == 0
    assert metrics.num_likes(empty).columns == ["question_id", "num_likes"]
    assert relations.parent_reply(empty).count() == 0
    assert integrity.check_not_null(empty).count() == 10
    assert integrity.check_foreign_keys(empty).count() == 8


def test_varchar_limit_counts_code_points(spark):
    forum = make_forum(spark, users=[(1, "a" * 255, "b" * 256), (2, "é" * 128, "ok")],
                       questions=[(1, "t" * 300, None, 1)])
    assert rows(integrity.varchar_length_violations(forum)) == [
        ("questions", 1, "title", 300), ("users", 1, "lname", 256), ("users", 2, "fname", 256)]
