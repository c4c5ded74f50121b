"""Relationships between users, questions and replies, answered for all rows at once.

Each output row carries the key it was found by (``question_id``,
``reply_id`` or ``for_user_id``) followed by the columns of the row found.
Edge tables are bags: a pair stored k times gives k rows. A parent reply is
matched on its id alone, so it may sit on another question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import having_key
from agora.sources.forum import Forum

REPLY_COLUMNS = ["id", "question_id", "parent_id", "user_id", "body"]
QUESTION_COLUMNS = ["id", "title", "body", "user_id"]


def _with_user(df: DataFrame, key: str, users: DataFrame, key_alias: str) -> DataFrame:
    """Inner-join ``users`` onto ``df`` by ``df.user_id``, as (key, id, fname, lname)."""
    u = users.select(F.col("id").alias("_uid"), "fname", "lname")
    joined = df.select(F.col(key).alias(key_alias), "user_id").join(u, F.col("user_id") == u["_uid"], "inner")
    return joined.select(key_alias, F.col("_uid").alias("id"), "fname", "lname")


def question_author(forum: Forum) -> DataFrame:
    """The user who asked each question; questions by missing users give no row."""
    return _with_user(forum.questions, "id", forum.users, "question_id")


def reply_author(forum: Forum) -> DataFrame:
    """The user who wrote each reply; replies by missing users give no row."""
    return _with_user(forum.replies, "id", forum.users, "reply_id")


def reply_question(forum: Forum) -> DataFrame:
    """The question of each reply's own question_id; missing questions give no row."""
    r = forum.replies.select(F.col("id").alias("reply_id"), F.col("question_id").alias("_qid"))
    q = forum.questions
    joined = r.join(q, r["_qid"] == q["id"], "inner")
    return joined.select("reply_id", q["id"], q["title"], q["body"], q["user_id"])


def parent_reply(forum: Forum) -> DataFrame:
    """Each reply with its direct parent's columns; nulls for a top-level or missing parent."""
    child = forum.replies.select(F.col("id").alias("reply_id"), F.col("parent_id").alias("_pid"))
    parent = forum.replies.select(*[F.col(c).alias(f"_p_{c}") for c in REPLY_COLUMNS])
    joined = child.join(parent, child["_pid"] == parent["_p_id"], "left")
    return joined.select("reply_id", *[F.col(f"_p_{c}").alias(c) for c in REPLY_COLUMNS])


def child_replies(forum: Forum) -> DataFrame:
    """Each existing reply's direct children (one level), keyed by the parent's id."""
    children = having_key(forum.replies, "parent_id", forum.replies)
    return children.select(F.col("parent_id").alias("reply_id"), *REPLY_COLUMNS)


def _live_edges(edges: DataFrame, forum: Forum) -> DataFrame:
    """Edge rows whose question exists (the user side is joined by the caller)."""
    return having_key(edges, "question_id", forum.questions)


def _users_on_edges(edges: DataFrame, forum: Forum) -> DataFrame:
    return _with_user(_live_edges(edges, forum), "question_id", forum.users, "question_id")


def _question_rows(forum: Forum, keyed: DataFrame) -> DataFrame:
    """Inner-join question rows onto ``keyed`` (for_user_id, _qid)."""
    q = forum.questions.select(*[F.col(c).alias(f"_q_{c}") for c in QUESTION_COLUMNS])
    joined = keyed.join(q, keyed["_qid"] == q["_q_id"], "inner")
    return joined.select("for_user_id", *[F.col(f"_q_{c}").alias(c) for c in QUESTION_COLUMNS])


def _questions_on_edges(edges: DataFrame, forum: Forum) -> DataFrame:
    live = having_key(edges, "user_id", forum.users).select(
        F.col("user_id").alias("for_user_id"), F.col("question_id").alias("_qid"))
    return _question_rows(forum, live)


def question_followers(forum: Forum) -> DataFrame:
    """The follower of every follow row on an existing question by an existing user."""
    return _users_on_edges(forum.question_follows, forum)


def followed_questions(forum: Forum) -> DataFrame:
    """The question of every follow row on an existing question by an existing user."""
    return _questions_on_edges(forum.question_follows, forum)


def question_likers(forum: Forum) -> DataFrame:
    """The liker of every like row on an existing question by an existing user."""
    return _users_on_edges(forum.question_likes, forum)


def liked_questions(forum: Forum) -> DataFrame:
    """Every question each existing user likes, one row per like row."""
    return _questions_on_edges(forum.question_likes, forum)


def first_liked_question(forum: Forum) -> DataFrame:
    """For each existing user who likes an existing question, the lowest-id such question."""
    live = having_key(having_key(forum.question_likes, "user_id", forum.users), "question_id", forum.questions)
    first = live.groupBy(F.col("user_id").alias("for_user_id")).agg(F.min("question_id").alias("_qid"))
    return _question_rows(forum, first)


def reply_context(forum: Forum) -> DataFrame:
    """Each reply with its question's title, its author's names and its parent's author."""
    r = forum.replies.select(F.col("id").alias("reply_id"), "question_id", "user_id", "parent_id")
    q = forum.questions.select(F.col("id").alias("_qid"), F.col("title").alias("question_title"))
    u = forum.users.select(F.col("id").alias("_uid"), F.col("fname").alias("author_fname"),
                           F.col("lname").alias("author_lname"))
    p = forum.replies.select(F.col("id").alias("_pid"), F.col("user_id").alias("parent_user_id"))
    joined = (r.join(q, r["question_id"] == q["_qid"], "left")
               .join(u, r["user_id"] == u["_uid"], "left")
               .join(p, r["parent_id"] == p["_pid"], "left"))
    return joined.select("reply_id", "question_title", "author_fname", "author_lname", "parent_user_id")


QUESTION_AUTHOR_SQL = """
SELECT q.id AS question_id, u.id, u.fname, u.lname FROM questions q JOIN users u ON u.id = q.user_id
"""

REPLY_AUTHOR_SQL = """
SELECT r.id AS reply_id, u.id, u.fname, u.lname FROM replies r JOIN users u ON u.id = r.user_id
"""

REPLY_QUESTION_SQL = """
SELECT r.id AS reply_id, q.id, q.title, q.body, q.user_id FROM replies r JOIN questions q ON q.id = r.question_id
"""

PARENT_REPLY_SQL = """
SELECT c.id AS reply_id, p.id, p.question_id, p.parent_id, p.user_id, p.body
FROM replies c LEFT JOIN replies p ON p.id = c.parent_id
"""

CHILD_REPLIES_SQL = """
SELECT p.id AS reply_id, c.id, c.question_id, c.parent_id, c.user_id, c.body
FROM replies p JOIN replies c ON c.parent_id = p.id
"""

QUESTION_FOLLOWERS_SQL = """
SELECT f.question_id, u.id, u.fname, u.lname
FROM question_follows f JOIN users u ON u.id = f.user_id JOIN questions q ON q.id = f.question_id
"""

FOLLOWED_QUESTIONS_SQL = """
SELECT f.user_id AS for_user_id, q.id, q.title, q.body, q.user_id
FROM question_follows f JOIN users u ON u.id = f.user_id JOIN questions q ON q.id = f.question_id
"""

QUESTION_LIKERS_SQL = """
SELECT l.question_id, u.id, u.fname, u.lname
FROM question_likes l JOIN users u ON u.id = l.user_id JOIN questions q ON q.id = l.question_id
"""

LIKED_QUESTIONS_SQL = """
SELECT l.user_id AS for_user_id, q.id, q.title, q.body, q.user_id
FROM question_likes l JOIN users u ON u.id = l.user_id JOIN questions q ON q.id = l.question_id
"""

FIRST_LIKED_QUESTION_SQL = """
WITH f AS (SELECT l.user_id, MIN(l.question_id) AS qid
           FROM question_likes l JOIN users u ON u.id = l.user_id JOIN questions q ON q.id = l.question_id
           GROUP BY l.user_id)
SELECT f.user_id AS for_user_id, q.id, q.title, q.body, q.user_id FROM f JOIN questions q ON q.id = f.qid
"""

REPLY_CONTEXT_SQL = """
SELECT r.id AS reply_id, q.title AS question_title, u.fname AS author_fname, u.lname AS author_lname,
       p.user_id AS parent_user_id
FROM replies r
LEFT JOIN questions q ON q.id = r.question_id
LEFT JOIN users u ON u.id = r.user_id
LEFT JOIN replies p ON p.id = r.parent_id
"""
