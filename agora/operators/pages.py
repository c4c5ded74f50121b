"""Everything about a few chosen questions or users, for pages and support work.

The chosen keys are filters on the scan of each table, so Parquet skips the row
groups without them. Keys that follow from the first ones, such as the
questions a user has asked, are fetched and pushed down in turn; where they are
too many for a filter, the table is joined with them instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import count_by, having_key
from agora.operators.metrics import question_stats_per_user
from agora.sources.forum import Forum

MOST_PUSHED = 1000

QUESTION_PAGE = "question_id long, part string, reply_id long, user_id long, fname string, lname string, title string, body string, num_likes long"
USER_PAGE = "user_id long, part string, fname string, lname string, average_karma double, question_id long, title string, reply_id long, body string"


def with_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is an ``id`` of ``keys``: by a filter on the scan if they are few."""
    found = [row.id for row in keys.filter("id is not null").select("id").distinct().limit(MOST_PUSHED + 1).collect()]
    return df.filter(F.col(column).isin(found)) if len(found) <= MOST_PUSHED else having_key(df, column, keys)


def _part(name: str, rows: DataFrame, columns: str) -> DataFrame:
    """``rows`` as the part ``name`` of a page; columns that they lack are null."""
    fields = [field.split() for field in columns.split(", ")]
    return rows.select(*[(F.lit(name) if column == "part" else F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(column)
                         for column, kind in fields])


def _stacked(parts: dict[str, DataFrame], columns: str) -> DataFrame:
    stacked = None
    for name, rows in parts.items():
        part = _part(name, rows, columns)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def question_page(forum: Forum, ids: Iterable[int]) -> DataFrame:
    """Chosen questions in full: a row for each question, reply, follower and liker, told apart by ``part``.

    Repeated ids count once, unknown ones give nothing. Replies at any depth
    are listed, also by missing users; follow and like rows only if their user
    exists. ``num_likes`` is the number of like rows listed.
    """
    chosen = sorted(set(ids))
    questions = forum.questions.filter(F.col("id").isin(chosen)).withColumnRenamed("id", "question_id")
    here = having_key(forum.replies.filter(F.col("question_id").isin(chosen)), "question_id", questions.withColumnRenamed("question_id", "id"))
    edges = {}
    for part, table in (("follower", forum.question_follows), ("liker", forum.question_likes)):
        rows = having_key(table.filter(F.col("question_id").isin(chosen)), "question_id", questions.withColumnRenamed("question_id", "id"))
        edges[part] = rows.join(forum.users.withColumnRenamed("id", "user_id"), "user_id")
    likes = having_key(forum.question_likes.filter(F.col("question_id").isin(chosen)), "user_id", forum.users)
    asked = questions.join(count_by(likes, "question_id", "num_likes"), "question_id", "left").fillna(0, ["num_likes"])
    names = forum.users.withColumnRenamed("id", "user_id")
    return _stacked({"question": asked.join(names, "user_id", "left"),
                     "reply": here.withColumnRenamed("id", "reply_id").join(names, "user_id", "left"), **edges}, QUESTION_PAGE)


def user_page(forum: Forum, ids: Iterable[int]) -> DataFrame:
    """Chosen users in full: names and average karma, and a row for each thing they asked, replied, follow and like.

    Repeated ids count once, unknown ones give nothing. Replies are listed even
    if their question is missing; follow and like rows are not. Karma counts the
    likes of these users' questions only.
    """
    users = forum.users.filter(F.col("id").isin(sorted(set(ids))))
    present = [row.id for row in users.select("id").collect()]  # at most as many as were asked for
    asked = forum.questions.filter(F.col("user_id").isin(present))
    likes = with_keys(forum.question_likes, "question_id", asked)
    karma = question_stats_per_user(Forum(users, asked, forum.replies, forum.question_follows, likes))
    profile = users.withColumnRenamed("id", "user_id").join(karma, "user_id", "left").withColumn(
        "average_karma", F.try_divide(F.col("likes_received").cast("double"), F.col("num_questions").cast("double")))
    replied = forum.replies.filter(F.col("user_id").isin(present)).withColumnRenamed("id", "reply_id")
    follows, liked = (table.filter(F.col("user_id").isin(present)) for table in (forum.question_follows, forum.question_likes))
    named = replied.select(F.col("question_id").alias("id")).union(follows.select("question_id")).union(liked.select("question_id"))
    titles = with_keys(forum.questions.select("id", "title"), "id", named).withColumnRenamed("id", "question_id")
    return _stacked({
        "user": profile,
        "asked": asked.drop("body").withColumnRenamed("id", "question_id"),
        "replied": replied.join(titles, "question_id", "left"),
        "follows": follows.join(titles, "question_id"),
        "likes": liked.join(titles, "question_id"),
    }, USER_PAGE)


QUESTION_PAGE_SQL = """
WITH edges AS (
  SELECT 'follower' AS part, f.question_id, u.* FROM question_follows f JOIN users u ON u.id = f.user_id
  UNION ALL SELECT 'liker', l.question_id, u.* FROM question_likes l JOIN users u ON u.id = l.user_id),
chosen AS (SELECT * FROM questions WHERE id IN (1, 3))
SELECT q.id AS question_id, 'question' AS part, CAST(NULL AS BIGINT) AS reply_id, q.user_id, u.fname, u.lname, q.title, q.body,
       (SELECT COUNT(*) FROM edges WHERE part = 'liker' AND question_id = q.id) AS num_likes
FROM chosen q LEFT JOIN users u ON u.id = q.user_id
UNION ALL
SELECT r.question_id, 'reply', r.id, r.user_id, u.fname, u.lname, NULL, r.body, NULL
FROM replies r JOIN chosen q ON q.id = r.question_id LEFT JOIN users u ON u.id = r.user_id
UNION ALL
SELECT e.question_id, e.part, NULL, e.id, e.fname, e.lname, NULL, NULL, NULL FROM edges e JOIN chosen q ON q.id = e.question_id
"""

USER_PAGE_SQL = """
WITH chosen AS (SELECT * FROM users WHERE id IN (1, 2)),
edges AS (SELECT 'follows' AS part, * FROM question_follows UNION ALL SELECT 'likes', * FROM question_likes)
SELECT u.id AS user_id, 'user' AS part, u.fname, u.lname,
       CAST((SELECT COUNT(*) FROM question_likes l JOIN questions q ON q.id = l.question_id WHERE q.user_id = u.id) AS DOUBLE)
         / NULLIF((SELECT COUNT(*) FROM questions q WHERE q.user_id = u.id), 0) AS average_karma,
       CAST(NULL AS BIGINT) AS question_id, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS BIGINT) AS reply_id, CAST(NULL AS VARCHAR) AS body
FROM chosen u
UNION ALL
SELECT q.user_id, 'asked', NULL, NULL, NULL, q.id, q.title, NULL, NULL FROM questions q JOIN chosen u ON u.id = q.user_id
UNION ALL
SELECT r.user_id, 'replied', NULL, NULL, NULL, r.question_id, q.title, r.id, r.body
FROM replies r JOIN chosen u ON u.id = r.user_id LEFT JOIN questions q ON q.id = r.question_id
UNION ALL
SELECT e.user_id, e.part, NULL, NULL, NULL, q.id, q.title, NULL, NULL
FROM edges e JOIN chosen u ON u.id = e.user_id JOIN questions q ON q.id = e.question_id
"""
