"""Named jobs: each reads a forum folder and returns the job's DataFrame.

Every job takes ``(spark, root)``, where ``root`` is a folder holding one
``<table>.parquet`` per forum table, reads whole tables with their declared
schemas and runs one operator over them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import (approx, audits, changes, digest, experts, finders, history, integrity, metrics, pages, recommend, relations,
                             repliers, reputation, search, threads)
from agora.sources import schemas
from agora.sources.forum import load_forum, read_changes


def most_liked(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return metrics.most_liked(load_forum(spark, root), n)


def most_followed(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return metrics.most_followed(load_forum(spark, root), n)


def num_likes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.num_likes(load_forum(spark, root))


def average_karma(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_karma(load_forum(spark, root))


def karma_histogram(spark: SparkSession, root: str) -> DataFrame:
    return metrics.karma_histogram(load_forum(spark, root))


def karma_leaderboard(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return metrics.karma_leaderboard(load_forum(spark, root), n)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_activity_summary(load_forum(spark, root))


def question_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.question_engagement_summary(load_forum(spark, root))


def top_questions_per_author(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return metrics.top_questions_per_author(load_forum(spark, root), n)


def most_replied_questions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return metrics.most_replied_questions(load_forum(spark, root), n)


def most_active_repliers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return metrics.most_active_repliers(load_forum(spark, root), n)


def co_liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.co_liked_questions(load_forum(spark, root))


# Scans, lookups and filters.

def scan_all_replies(spark: SparkSession, root: str) -> DataFrame:
    return finders.scan_all(load_forum(spark, root).replies, schemas.REPLIES)


def find_users_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The users rows for every id named in the user change batch, in one semi-join."""
    return finders.find_by_id(load_forum(spark, root).users, read_changes(spark, root, "users"))


def where_equals_questions(spark: SparkSession, root: str, conditions: Mapping[str, Any] | None = None) -> DataFrame:
    """Questions whose columns have these values; by default those of user 3 without a body."""
    return finders.where_equals(load_forum(spark, root).questions, conditions or {"user_id": 3, "body": None})


def where_sql_users(spark: SparkSession, root: str, predicate: str = "lname ILIKE 'o''%' OR fname = ''") -> DataFrame:
    return finders.where_sql(load_forum(spark, root).users, predicate)


def find_by_first_match(spark: SparkSession, root: str, conditions: Mapping[str, Any] | None = None) -> DataFrame:
    """The lowest-id user whose columns have these values; by default the names of user 1."""
    users = load_forum(spark, root).users
    if conditions:
        return finders.find_by(users, conditions)
    first = users.filter(F.col("id") == 1).select("fname", "lname").take(1)
    if not first:
        return users.limit(0)
    return finders.find_by(users, {"fname": first[0]["fname"], "lname": first[0]["lname"]})


def first_user_per_name(spark: SparkSession, root: str) -> DataFrame:
    return finders.first_user_per_name(load_forum(spark, root))


def authored_questions(spark: SparkSession, root: str) -> DataFrame:
    return finders.authored_questions(load_forum(spark, root))


def first_authored_question(spark: SparkSession, root: str) -> DataFrame:
    return finders.first_authored_question(load_forum(spark, root))


def authored_replies(spark: SparkSession, root: str) -> DataFrame:
    return finders.authored_replies(load_forum(spark, root))


def question_replies(spark: SparkSession, root: str) -> DataFrame:
    return finders.question_replies(load_forum(spark, root))


def shared_user_names(spark: SparkSession, root: str) -> DataFrame:
    return finders.shared_user_names(load_forum(spark, root))


# Relationships.

def question_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_author(load_forum(spark, root))


def reply_author(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_author(load_forum(spark, root))


def reply_question(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_question(load_forum(spark, root))


def parent_reply(spark: SparkSession, root: str) -> DataFrame:
    return relations.parent_reply(load_forum(spark, root))


def child_replies(spark: SparkSession, root: str) -> DataFrame:
    return relations.child_replies(load_forum(spark, root))


def question_followers(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_followers(load_forum(spark, root))


def followed_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.followed_questions(load_forum(spark, root))


def question_likers(spark: SparkSession, root: str) -> DataFrame:
    return relations.question_likers(load_forum(spark, root))


def liked_questions(spark: SparkSession, root: str) -> DataFrame:
    return relations.liked_questions(load_forum(spark, root))


def first_liked_question(spark: SparkSession, root: str) -> DataFrame:
    return relations.first_liked_question(load_forum(spark, root))


def reply_context(spark: SparkSession, root: str) -> DataFrame:
    return relations.reply_context(load_forum(spark, root))


# Chosen questions and users, search and rankings.

def question_page(spark: SparkSession, root: str, ids: Sequence[int] = (1, 3)) -> DataFrame:
    """Chosen questions in full: text, asker, number of likes, replies, followers and likers."""
    return pages.question_page(load_forum(spark, root), ids)


def user_page(spark: SparkSession, root: str, ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Chosen users in full: name, average karma, and what they asked, replied to, follow and like."""
    return pages.user_page(load_forum(spark, root), ids)


def search_questions(spark: SparkSession, root: str, text: str = "slow JOIN on a large table", n: int = 20) -> DataFrame:
    """The questions that best match a search text, best first."""
    return search.search_questions(load_forum(spark, root).questions, text, n)


def expert_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Users scored by how much others rely on their replies."""
    return experts.expert_ranking(load_forum(spark, root))


def recommend_questions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Questions that each user may like, learned from what all users like and follow."""
    return recommend.recommend_questions(load_forum(spark, root), n)


# Integrity and audits.

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(load_forum(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(load_forum(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(load_forum(spark, root))


def varchar_length_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.varchar_length_violations(load_forum(spark, root))


def duplicate_edges(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_edges(load_forum(spark, root))


def orphan_edges(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_edges(load_forum(spark, root))


def self_likes(spark: SparkSession, root: str) -> DataFrame:
    return audits.self_likes(load_forum(spark, root))


def unanswered_questions(spark: SparkSession, root: str) -> DataFrame:
    return audits.unanswered_questions(load_forum(spark, root))


def unliked_questions(spark: SparkSession, root: str) -> DataFrame:
    return audits.unliked_questions(load_forum(spark, root))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return audits.inactive_users(load_forum(spark, root))


def followers_without_like(spark: SparkSession, root: str) -> DataFrame:
    return audits.followers_without_like(load_forum(spark, root))


def cross_question_replies(spark: SparkSession, root: str) -> DataFrame:
    return audits.cross_question_replies(load_forum(spark, root))


# Change batches.

def _batches(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_changes(spark, root, t) for t in schemas.ENTITY_TABLES}


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.classify_changes(load_forum(spark, root), _batches(spark, root))


def snapshot_diff_users(spark: SparkSession, root: str) -> DataFrame:
    return changes.snapshot_diff(load_forum(spark, root).users, read_changes(spark, root, "users"), "users")


def latest_change_per_id(spark: SparkSession, root: str) -> DataFrame:
    return changes.latest_change_per_id(read_changes(spark, root, "users"), "users")


def question_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that a question has had and when it was current, for audits and reports as of a past time."""
    return history.row_history(load_forum(spark, root).questions, read_changes(spark, root, "questions"), "questions")


def follower_digest(spark: SparkSession, root: str) -> DataFrame:
    """What others have written on the questions that each user follows, since the snapshot."""
    return digest.follower_digest(load_forum(spark, root), read_changes(spark, root, "questions"), read_changes(spark, root, "replies"))


def karma_history(spark: SparkSession, root: str) -> DataFrame:
    """How each user's average karma moves from day to day with the saves of questions and likes, for reputation graphs."""
    return reputation.karma_history(load_forum(spark, root), read_changes(spark, root, "questions"), read_changes(spark, root, "question_likes"))


def suggest_repliers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Users who could answer each question that has no reply."""
    return repliers.suggest_repliers(load_forum(spark, root), n)


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.late_changes(_batches(spark, root))


def changes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return changes.changes_per_hour(_batches(spark, root))


def question_saves_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Saves of each question and of replies on it, per day of making."""
    return changes.question_saves_by_day(_batches(spark, root))


# Reply threads.

def reply_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_thread_roots(load_forum(spark, root).replies)


def reply_parent_cycles(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_parent_cycles(load_forum(spark, root).replies)


def thread_depth_by_question(spark: SparkSession, root: str) -> DataFrame:
    return threads.thread_depth_by_question(load_forum(spark, root).replies)


def reply_descendant_counts(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_descendant_counts(load_forum(spark, root).replies)


def reply_ancestor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return threads.reply_ancestor_pairs(load_forum(spark, root).replies)


# Approximate aggregates.

def approx_distinct_followers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_followers(load_forum(spark, root))


def approx_distinct_likers_total(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_likers_total(load_forum(spark, root))


def approx_likes_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_likes_percentiles(load_forum(spark, root))


def approx_most_followed(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_most_followed(load_forum(spark, root))


def thread_tree_export(spark: SparkSession, root: str) -> DataFrame:
    return threads.thread_tree_export(load_forum(spark, root))


def user_by_name(spark: SparkSession, root: str) -> DataFrame:
    """For every (fname, lname) named in the user change batch, the lowest-id user with exactly that name."""
    names = read_changes(spark, root, "users").select("fname", "lname")
    return finders.user_by_name(load_forum(spark, root), names)


def reply_changes_new_loops(spark: SparkSession, root: str) -> DataFrame:
    """Replies that applying the reply change batch would put on a parent loop that did not exist before."""
    replies = load_forum(spark, root).replies
    after = changes.apply_changes(replies, read_changes(spark, root, "replies"), "replies")
    return threads.new_loops(replies, after)
