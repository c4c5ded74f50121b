"""What is missing, repeated or odd in the forum: unanswered and unliked
questions, inactive users, repeated and orphan edges, self-likes, follows
without a like and replies whose parent sits on another question.

Edge tables are reduced to (pair, count) before they meet another table, so
a pair or a key stored many times crosses the shuffle once per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import having_key, lacking_key
from agora.operators.metrics import counted_likes
from agora.sources import schemas as S
from agora.sources.forum import Forum

QUESTION_COLUMNS = ["id", "title", "body", "user_id"]


def _pair_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("user_id", "question_id").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_edges(forum: Forum) -> DataFrame:
    """Follow and like pairs stored two or more times, with their row counts."""
    parts = [_pair_counts(forum.table(t)).filter(F.col("row_count") >= 2)
             .select(F.lit(t).alias("table_name"), "user_id", "question_id", "row_count")
             for t in S.EDGE_TABLES]
    return parts[0].unionByName(parts[1])


DUPLICATE_EDGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, user_id, question_id, COUNT(*) AS row_count FROM {t} "
    f"GROUP BY user_id, question_id HAVING COUNT(*) >= 2" for t in S.EDGE_TABLES
)


def orphan_edges(forum: Forum) -> DataFrame:
    """Edge pairs whose user or question (or both) does not exist, with row counts."""
    users = forum.users.select(F.col("id").alias("_uid"), F.lit(True).alias("_u_ok"))
    questions = forum.questions.select(F.col("id").alias("_qid"), F.lit(True).alias("_q_ok"))
    parts = []
    for table in S.EDGE_TABLES:
        pairs = _pair_counts(forum.table(table))
        joined = (pairs.join(users, pairs["user_id"] == users["_uid"], "left")
                       .join(questions, pairs["question_id"] == questions["_qid"], "left"))
        no_user = F.col("_u_ok").isNull()
        no_question = F.col("_q_ok").isNull()
        missing = (F.when(no_user & no_question, "both").when(no_user, "user")
                   .when(no_question, "question"))
        parts.append(joined.filter(no_user | no_question).select(
            F.lit(table).alias("table_name"), "user_id", "question_id", missing.alias("missing"), "row_count"))
    return parts[0].unionByName(parts[1])


ORPHAN_EDGES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, e.user_id, e.question_id,
        CASE WHEN u.id IS NULL AND q.id IS NULL THEN 'both' WHEN u.id IS NULL THEN 'user' ELSE 'question' END AS missing,
        COUNT(*) AS row_count
    FROM {t} e LEFT JOIN users u ON u.id = e.user_id LEFT JOIN questions q ON q.id = e.question_id
    WHERE u.id IS NULL OR q.id IS NULL
    GROUP BY e.user_id, e.question_id, u.id, q.id""" for t in S.EDGE_TABLES
)


def self_likes(forum: Forum) -> DataFrame:
    """Like pairs where the liker asked the liked question, with row counts."""
    pairs = _pair_counts(forum.question_likes)
    q = forum.questions.select(F.col("id").alias("_qid"), F.col("user_id").alias("_asker"))
    joined = pairs.join(q, (pairs["question_id"] == q["_qid"]) & (pairs["user_id"] == q["_asker"]), "left_semi")
    return joined.select("user_id", "question_id", "row_count")


SELF_LIKES_SQL = """
SELECT l.user_id, l.question_id, COUNT(*) AS row_count
FROM question_likes l JOIN questions q ON q.id = l.question_id AND q.user_id = l.user_id
GROUP BY l.user_id, l.question_id
"""


def unanswered_questions(forum: Forum) -> DataFrame:
    """Questions that no reply names as its question."""
    answered = forum.replies.select(F.col("question_id").alias("id")).distinct()
    return lacking_key(forum.questions, "id", answered).select(*QUESTION_COLUMNS)


UNANSWERED_QUESTIONS_SQL = """
SELECT id, title, body, user_id FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
"""


def unliked_questions(forum: Forum) -> DataFrame:
    """Questions with no like from an existing user."""
    liked = counted_likes(forum).select(F.col("question_id").alias("id")).distinct()
    return lacking_key(forum.questions, "id", liked).select(*QUESTION_COLUMNS)


UNLIKED_QUESTIONS_SQL = """
SELECT id, title, body, user_id FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM question_likes l JOIN users u ON u.id = l.user_id WHERE l.question_id = q.id)
"""


def inactive_users(forum: Forum) -> DataFrame:
    """Users who never asked, replied, followed or liked anything."""
    acting = (forum.questions.select("user_id")
              .unionByName(forum.replies.select("user_id"))
              .unionByName(forum.question_follows.select("user_id"))
              .unionByName(forum.question_likes.select("user_id"))
              .distinct().select(F.col("user_id").alias("id")))
    return lacking_key(forum.users, "id", acting).select("id", "fname", "lname")


INACTIVE_USERS_SQL = """
SELECT id, fname, lname FROM users u
WHERE NOT EXISTS (SELECT 1 FROM questions x WHERE x.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM replies x WHERE x.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM question_follows x WHERE x.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM question_likes x WHERE x.user_id = u.id)
"""


def followers_without_like(forum: Forum) -> DataFrame:
    """Distinct (user, question) follow pairs of existing users and questions with no like row."""
    follows = forum.question_follows.select("user_id", "question_id").distinct()
    live = having_key(having_key(follows, "user_id", forum.users), "question_id", forum.questions)
    likes = forum.question_likes.select(F.col("user_id").alias("_u"), F.col("question_id").alias("_q")).distinct()
    cond = (live["user_id"] == likes["_u"]) & (live["question_id"] == likes["_q"])
    return live.join(likes, cond, "left_anti")


FOLLOWERS_WITHOUT_LIKE_SQL = """
SELECT DISTINCT f.user_id, f.question_id
FROM question_follows f JOIN users u ON u.id = f.user_id JOIN questions q ON q.id = f.question_id
WHERE NOT EXISTS (SELECT 1 FROM question_likes l WHERE l.user_id = f.user_id AND l.question_id = f.question_id)
"""


def cross_question_replies(forum: Forum) -> DataFrame:
    """Replies whose existing parent reply is on a different question."""
    c = forum.replies.select(F.col("id").alias("reply_id"), "question_id", "parent_id")
    p = forum.replies.select(F.col("id").alias("_pid"), F.col("question_id").alias("parent_question_id"))
    joined = c.join(p, c["parent_id"] == p["_pid"], "inner")
    return joined.filter(F.col("question_id") != F.col("parent_question_id")).select(
        "reply_id", "question_id", "parent_id", "parent_question_id")


CROSS_QUESTION_REPLIES_SQL = """
SELECT c.id AS reply_id, c.question_id, c.parent_id, p.question_id AS parent_question_id
FROM replies c JOIN replies p ON p.id = c.parent_id
WHERE c.question_id <> p.question_id
"""
