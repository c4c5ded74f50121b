"""How average karma moves from day to day while questions and likes are saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.keys import having_key
from agora.operators.changes import INSERT_NEW_QUESTIONS_SQL, invalid, numbered_inserts
from agora.sources.forum import Forum


def askers_by_day(forum: Forum, question_saves: DataFrame) -> DataFrame:
    """(question_id, day, user_id) from each day on which a question gets an asker or another save of it counts.

    ``day`` is null for the questions as stored. At the end of a day the valid
    update with the highest ``seq`` among those made so far counts, so one
    that was made later but has a lower ``seq`` changes nothing.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int")).alias("day")
    saves = question_saves.filter(~invalid("questions")).select("seq", "id", "user_id", day).distinct()
    latest = having_key(saves.filter("id is not null"), "id", forum.questions).groupBy("id", "day").agg(F.max("seq").alias("seq"))
    before = F.max("seq").over(Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    counting = latest.withColumn("before", before).filter("before is null or seq > before").select("seq", F.col("id").alias("question_id"))
    inserted = numbered_inserts(forum.questions, question_saves, "questions", ["seq"]).select("seq", F.col("id").alias("question_id"))
    made = counting.unionByName(inserted).join(saves.drop("id"), "seq").select("question_id", "day", "user_id")
    return forum.questions.select(F.col("id").alias("question_id"), F.lit(None).cast("date").alias("day"), "user_id").unionByName(made)


def karma_history(forum: Forum, question_saves: DataFrame, like_saves: DataFrame) -> DataFrame:
    """A row per user and day (UTC) on which their number of questions or of likes received ends up different.

    Columns: ``user_id``, ``day``, ``num_questions``, ``num_likes``,
    ``average_karma`` and ``previous_karma``, that of the day before; karma is
    null without questions. A question that changes hands takes all its likes
    along. Likes of a question that isn't there yet count once it is.

    Likes are counted per question and day before anything else, so a question
    with a large share of them has no more rows than there are days.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int")).alias("day")
    no_user, no_day = F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("date").alias("day")
    new = like_saves.filter(~invalid("question_likes")).select("seq", "question_id", day).distinct()
    likes = forum.question_likes.select("question_id", no_day).unionByName(new.drop("seq")).select("question_id", "day", no_user, F.lit(1).alias("likes"))
    askers = askers_by_day(forum, question_saves).withColumn("likes", F.lit(0))
    days = askers.unionByName(likes).groupBy("question_id", "day").agg(F.max("user_id").alias("asker"), F.sum("likes").alias("likes"))

    by_day = Window.partitionBy("question_id").orderBy(F.asc_nulls_first("day"))
    state = days.select("question_id", "day", F.last("asker", ignorenulls=True).over(by_day).alias("asker"), F.sum("likes").over(by_day).alias("likes"))
    state = state.withColumns({"old_asker": F.lag("asker").over(by_day), "old_likes": F.lag("likes").over(by_day)})
    gains = F.struct(F.col("asker").alias("user_id"), F.lit(1).alias("questions"), F.col("likes").alias("likes"))
    losses = F.struct(F.col("old_asker").alias("user_id"), F.lit(-1).alias("questions"), (-F.col("old_likes")).alias("likes"))
    moves = state.select("day", F.inline(F.array(gains, losses))).filter("user_id is not null")
    moves = moves.groupBy("user_id", "day").agg(F.sum("questions").alias("questions"), F.sum("likes").alias("likes"))

    so_far = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("day"))
    totals = having_key(moves, "user_id", forum.users).withColumns({
        "num_questions": F.sum("questions").over(so_far), "num_likes": F.sum("likes").over(so_far)})
    totals = totals.withColumn("average_karma", F.try_divide(F.col("num_likes").cast("double"), F.col("num_questions").cast("double")))
    totals = totals.withColumn("previous_karma", F.lag("average_karma").over(so_far))
    return totals.filter("day is not null and (questions != 0 or likes != 0)").select(
        "user_id", "day", "num_questions", "num_likes", "average_karma", "previous_karma")


KARMA_HISTORY_SQL = f"""
WITH saves AS (
  SELECT DISTINCT seq, id, user_id, CAST(changed_at AS DATE) AS day FROM question_changes WHERE title IS NOT NULL AND user_id IS NOT NULL),
all_likes AS (
  SELECT question_id, DATE '0001-01-01' AS day FROM question_likes
  UNION ALL
  SELECT question_id, day FROM (
    SELECT DISTINCT seq, question_id, CAST(changed_at AS DATE) AS day FROM like_changes WHERE user_id IS NOT NULL AND question_id IS NOT NULL)),
days AS (SELECT day FROM saves UNION SELECT day FROM all_likes UNION SELECT DATE '0001-01-01'),
updated AS (SELECT d.day, s.id, ARG_MAX(s.user_id, s.seq) AS user_id FROM days d JOIN saves s ON s.day <= d.day WHERE s.id IS NOT NULL GROUP BY ALL),
asked AS (
  SELECT d.day, q.id, COALESCE(u.user_id, q.user_id) AS user_id
  FROM days d CROSS JOIN questions q LEFT JOIN updated u ON u.day = d.day AND u.id = q.id
  UNION ALL
  SELECT d.day, i.id, i.user_id FROM ({INSERT_NEW_QUESTIONS_SQL}) i JOIN saves s ON s.seq = i.seq JOIN days d ON s.day <= d.day),
liked AS (SELECT d.day, l.question_id, COUNT(*) AS n FROM days d JOIN all_likes l ON l.day <= d.day GROUP BY ALL),
per_user AS (
  SELECT a.day, a.user_id, COUNT(*) AS q, SUM(COALESCE(l.n, 0)) AS l
  FROM asked a LEFT JOIN liked l ON l.day = a.day AND l.question_id = a.id GROUP BY ALL),
totals AS (
  SELECT u.id AS user_id, d.day, COALESCE(p.q, 0) AS q, CAST(COALESCE(p.l, 0) AS BIGINT) AS l
  FROM users u CROSS JOIN days d LEFT JOIN per_user p ON p.user_id = u.id AND p.day = d.day),
compared AS (SELECT *, LAG(q) OVER w AS old_q, LAG(l) OVER w AS old_l FROM totals WINDOW w AS (PARTITION BY user_id ORDER BY day))
SELECT user_id, day, q AS num_questions, l AS num_likes, CAST(l AS DOUBLE) / NULLIF(q, 0) AS average_karma,
       CAST(old_l AS DOUBLE) / NULLIF(old_q, 0) AS previous_karma
FROM compared WHERE q <> old_q OR l <> old_l
"""
