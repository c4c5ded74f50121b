"""What others have written on the questions that each user follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import having_key
from agora.operators import changes
from agora.operators.changes import invalid
from agora.sources.forum import Forum


def follower_digest(forum: Forum, question_saves: DataFrame, reply_saves: DataFrame) -> DataFrame:
    """A row per follower and question with news: (user_id, question_id, title, new_replies, edits, latest_at).

    News are valid new replies and valid updates of the question, each save
    once; a follower's own saves are no news to them. The title is the one
    after all updates.

    Followers aren't paired with single news, which would multiply on a busy
    question. Its news are counted once for everyone, and each follower's own
    are taken off. The latest news of others is that of the last writer, or for
    that writer, the latest of anyone else.
    """
    replies = reply_saves.filter(F.col("id").isNull() & ~invalid("replies")).select(
        "seq", "question_id", "user_id", "changed_at", F.lit(1).alias("reply"), F.lit(0).alias("edit"))
    edits = question_saves.filter(F.col("id").isNotNull() & ~invalid("questions")).select(
        "seq", F.col("id").alias("question_id"), "user_id", "changed_at", F.lit(0).alias("reply"), F.lit(1).alias("edit"))
    news = having_key(replies.union(edits).distinct(), "question_id", forum.questions)
    by_writer = news.groupBy("question_id", F.col("user_id").alias("writer")).agg(
        F.sum("reply").alias("own_replies"), F.sum("edit").alias("own_edits"), F.max("changed_at").alias("at"))
    last = by_writer.groupBy("question_id").agg(
        F.sum("own_replies").alias("replies"), F.sum("own_edits").alias("edits"), F.max(F.struct("at", "writer")).alias("last"))
    others = by_writer.join(last.select("question_id", "last"), "question_id").filter("writer != last.writer").groupBy(
        "question_id").agg(F.max("at").alias("before"))
    summary = last.join(others, "question_id", "left")

    follows = having_key(forum.question_follows.select("user_id", "question_id").distinct(), "user_id", forum.users)
    own = by_writer.select("question_id", F.col("writer").alias("user_id"), "own_replies", "own_edits")
    told = follows.join(summary, "question_id").join(own, ["question_id", "user_id"], "left").select(
        "user_id", "question_id", (F.col("replies") - F.coalesce("own_replies", F.lit(0))).alias("new_replies"),
        (F.col("edits") - F.coalesce("own_edits", F.lit(0))).alias("edits"),
        F.when(F.col("last.writer") == F.col("user_id"), F.col("before")).otherwise(F.col("last.at")).alias("latest_at"))
    named = having_key(forum.questions, "id", summary.select(F.col("question_id").alias("id")))
    titles = changes.update_existing(named, question_saves, "questions").select(F.col("id").alias("question_id"), "title")
    return told.filter("new_replies + edits > 0").join(titles, "question_id").select(
        "user_id", "question_id", "title", "new_replies", "edits", "latest_at")


FOLLOWER_DIGEST_SQL = f"""
WITH news AS (
  SELECT DISTINCT 'reply' AS kind, seq, question_id, user_id, changed_at FROM reply_changes
  WHERE id IS NULL AND question_id IS NOT NULL AND user_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'edit', seq, id, user_id, changed_at FROM question_changes
  WHERE id IS NOT NULL AND title IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT DISTINCT user_id, question_id FROM question_follows WHERE user_id IN (SELECT id FROM users)),
q AS ({changes.UPDATE_EXISTING_QUESTIONS_SQL})
SELECT f.user_id, f.question_id, q.title, COUNT(*) FILTER (WHERE kind = 'reply') AS new_replies,
       COUNT(*) FILTER (WHERE kind = 'edit') AS edits, MAX(n.changed_at) AS latest_at
FROM f JOIN news n ON n.question_id = f.question_id AND n.user_id <> f.user_id JOIN q ON q.id = f.question_id
GROUP BY f.user_id, f.question_id, q.title
"""
