"""Counts, averages and rankings over likes, follows and replies.

Plans count edges per key before joining entity text: a question's title and
body (bodies can be 100k characters) are joined only to the counted, and for
top-k reports already ranked, keys. A like or follow counts only if its user
exists; that test is a semi-join on user ids, which adaptive execution splits
when a few busy users hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.keys import count_by, having_key
from agora.sources.forum import Forum

QUESTION_COLUMNS = ["id", "title", "body", "user_id"]


def counted_likes(forum: Forum) -> DataFrame:
    """Like rows whose user exists; repeated pairs and self-likes stay."""
    return having_key(forum.question_likes, "user_id", forum.users)


def counted_follows(forum: Forum) -> DataFrame:
    """Follow rows whose user exists; repeated pairs stay."""
    return having_key(forum.question_follows, "user_id", forum.users)


def first_rows(ranked: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows; all of them if ``n`` is negative."""
    return ranked if n < 0 else ranked.limit(n)


def _top_questions(forum: Forum, counts: DataFrame, name: str, n: int,
                   columns: list[str] | None = None) -> DataFrame:
    """The ``n`` existing questions with the highest ``name``, ties by lower id.

    The ranking runs on (question_id, count) pairs only. The planner knows
    that ``n`` winners are few, so it sends them to the question scan and
    question text isn't shuffled. A negative ``n`` means no limit.
    """
    columns = columns or QUESTION_COLUMNS
    q = forum.questions
    present = having_key(counts, "question_id", q)
    ranked = first_rows(present.orderBy(F.desc(name), F.asc("question_id")), n)
    joined = q.join(ranked, q["id"] == ranked["question_id"], "inner")
    return joined.select(*[q[c] for c in columns], ranked[name]).orderBy(F.desc(name), F.asc("id"))


def most_liked(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` questions with the most like rows from existing users."""
    counts = count_by(counted_likes(forum), "question_id", "num_likes")
    return _top_questions(forum, counts, "num_likes", n)


MOST_LIKED_SQL = """
SELECT q.id, q.title, q.body, q.user_id, COUNT(*) AS num_likes
FROM question_likes l
JOIN users u ON u.id = l.user_id
JOIN questions q ON q.id = l.question_id
GROUP BY q.id, q.title, q.body, q.user_id
ORDER BY num_likes DESC, q.id
LIMIT 10
"""


def most_followed(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` questions with the most follow rows from existing users."""
    counts = count_by(counted_follows(forum), "question_id", "num_followers")
    return _top_questions(forum, counts, "num_followers", n)


MOST_FOLLOWED_SQL = """
SELECT q.id, q.title, q.body, q.user_id, COUNT(*) AS num_followers
FROM question_follows f
JOIN users u ON u.id = f.user_id
JOIN questions q ON q.id = f.question_id
GROUP BY q.id, q.title, q.body, q.user_id
ORDER BY num_followers DESC, q.id
LIMIT 10
"""


def likes_per_question(forum: Forum) -> DataFrame:
    """(question_id, num_likes) for every question with a counted like."""
    return count_by(counted_likes(forum), "question_id", "num_likes")


def num_likes(forum: Forum) -> DataFrame:
    """Every question with its number of likes from existing users, 0 if none."""
    q = forum.questions.select(F.col("id").alias("question_id"))
    counts = likes_per_question(forum).withColumnRenamed("question_id", "_qid")
    joined = q.join(counts, q["question_id"] == counts["_qid"], "left")
    return joined.select("question_id", F.coalesce("num_likes", F.lit(0)).alias("num_likes"))


NUM_LIKES_SQL = """
SELECT q.id AS question_id, COUNT(u.id) AS num_likes
FROM questions q
LEFT JOIN question_likes l ON l.question_id = q.id
LEFT JOIN users u ON u.id = l.user_id
GROUP BY q.id
"""


STREAM_NUM_LIKES_SQL = """
SELECT l.question_id, COUNT(*) AS num_likes
FROM question_likes l JOIN users u ON u.id = l.user_id JOIN questions q ON q.id = l.question_id
GROUP BY l.question_id
"""

STREAM_MOST_LIKED_SQL = MOST_LIKED_SQL


def question_stats_per_user(forum: Forum) -> DataFrame:
    """(user_id, num_questions, likes_received) for every user_id that asked.

    Likes from any user_id count here, existing or not.
    """
    per_question = count_by(forum.question_likes, "question_id", "_likes", "_qid")
    q = forum.questions.select("id", "user_id")
    joined = q.join(per_question, q["id"] == per_question["_qid"], "left")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_questions"),
        F.coalesce(F.sum("_likes"), F.lit(0)).cast("bigint").alias("likes_received"),
    )


def _karma(likes: str, asked: str):
    return F.try_divide(F.col(likes).cast("double"), F.col(asked).cast("double"))


def karma_per_user(forum: Forum) -> DataFrame:
    """Every user with names and average karma (null for users who never asked)."""
    u = forum.users
    stats = question_stats_per_user(forum).withColumnRenamed("user_id", "_uid")
    joined = u.join(stats, u["id"] == stats["_uid"], "left")
    return joined.select(
        F.col("id").alias("user_id"), "fname", "lname",
        _karma("likes_received", "num_questions").alias("average_karma"),
    )


def average_karma(forum: Forum) -> DataFrame:
    """Likes received per question asked, for every user; null without questions."""
    return karma_per_user(forum).select("user_id", "average_karma")


AVERAGE_KARMA_SQL = """
WITH per_q AS (
  SELECT q.id, q.user_id, COUNT(l.question_id) AS likes
  FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
  GROUP BY q.id, q.user_id)
SELECT u.id AS user_id,
       CAST(SUM(p.likes) AS DOUBLE) / NULLIF(COUNT(p.id), 0) AS average_karma
FROM users u LEFT JOIN per_q p ON p.user_id = u.id
GROUP BY u.id
"""


def karma_histogram(forum: Forum) -> DataFrame:
    """Users per whole-number band of average karma; null karma is its own band."""
    bands = average_karma(forum).select(F.floor("average_karma").cast("bigint").alias("bucket"))
    return bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("num_users"))


KARMA_HISTOGRAM_SQL = f"""
WITH k AS ({AVERAGE_KARMA_SQL})
SELECT CAST(FLOOR(average_karma) AS BIGINT) AS bucket, COUNT(*) AS num_users
FROM k GROUP BY 1
"""


def karma_leaderboard(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` users with the highest average karma, ties by lower id."""
    ranked = karma_per_user(forum).filter(F.col("average_karma").isNotNull())
    return ranked.orderBy(F.desc("average_karma"), F.asc("user_id")).limit(n)


KARMA_LEADERBOARD_SQL = f"""
WITH k AS ({AVERAGE_KARMA_SQL})
SELECT k.user_id, u.fname, u.lname, k.average_karma
FROM k JOIN users u ON u.id = k.user_id
WHERE k.average_karma IS NOT NULL
ORDER BY k.average_karma DESC, k.user_id
LIMIT 10
"""


def user_activity_summary(forum: Forum) -> DataFrame:
    """One profile row per user: asked, replied, followed, liked, likes received, karma.

    The per-user counts from four tables are stacked and summed in a single
    aggregation, then joined once onto users.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    stats = question_stats_per_user(forum).select(
        "user_id", "num_questions", zero.alias("num_replies"), zero.alias("follows_given"),
        zero.alias("likes_given"), "likes_received")
    replies = forum.replies.select("user_id", zero.alias("num_questions"), one.alias("num_replies"),
                                   zero.alias("follows_given"), zero.alias("likes_given"),
                                   zero.alias("likes_received"))
    follows = forum.question_follows.select("user_id", zero.alias("num_questions"), zero.alias("num_replies"),
                                            one.alias("follows_given"), zero.alias("likes_given"),
                                            zero.alias("likes_received"))
    likes = forum.question_likes.select("user_id", zero.alias("num_questions"), zero.alias("num_replies"),
                                        zero.alias("follows_given"), one.alias("likes_given"),
                                        zero.alias("likes_received"))
    measures = ["num_questions", "num_replies", "follows_given", "likes_given", "likes_received"]
    totals = (stats.unionByName(replies).unionByName(follows).unionByName(likes)
              .groupBy(F.col("user_id").alias("_uid"))
              .agg(*[F.sum(m).alias(m) for m in measures]))
    u = forum.users.select("id")
    joined = u.join(totals, u["id"] == totals["_uid"], "left")
    return joined.select(
        F.col("id").alias("user_id"),
        *[F.coalesce(F.col(m), zero).alias(m) for m in measures],
    ).withColumn("average_karma", _karma("likes_received", "num_questions"))


USER_ACTIVITY_SUMMARY_SQL = """
WITH qs AS (
  SELECT q.user_id, COUNT(*) AS num_questions, SUM(COALESCE(l.n, 0)) AS likes_received
  FROM questions q
  LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY 1) l
    ON l.question_id = q.id
  GROUP BY q.user_id),
r AS (SELECT user_id, COUNT(*) AS n FROM replies GROUP BY 1),
f AS (SELECT user_id, COUNT(*) AS n FROM question_follows GROUP BY 1),
l AS (SELECT user_id, COUNT(*) AS n FROM question_likes GROUP BY 1)
SELECT u.id AS user_id,
       COALESCE(qs.num_questions, 0) AS num_questions,
       COALESCE(r.n, 0) AS num_replies,
       COALESCE(f.n, 0) AS follows_given,
       COALESCE(l.n, 0) AS likes_given,
       CAST(COALESCE(qs.likes_received, 0) AS BIGINT) AS likes_received,
       CAST(qs.likes_received AS DOUBLE) / NULLIF(qs.num_questions, 0) AS average_karma
FROM users u
LEFT JOIN qs ON qs.user_id = u.id
LEFT JOIN r ON r.user_id = u.id
LEFT JOIN f ON f.user_id = u.id
LEFT JOIN l ON l.user_id = u.id
"""


def question_engagement_summary(forum: Forum) -> DataFrame:
    """One row per question: author name, likes, follows, distinct followers, replies.

    Follows are first counted per (question, user) pair, so distinct
    followers come from a second, partial aggregation rather than a
    distinct-aggregate; all per-question counts are then stacked and summed
    once.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    cols = ["num_likes", "num_follows", "distinct_followers", "num_replies", "num_top_level"]

    def stack(df: DataFrame, **values) -> DataFrame:
        return df.select("question_id", *[values.get(c, zero).alias(c) for c in cols])

    pairs = counted_follows(forum).groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = [
        stack(counted_likes(forum), num_likes=one),
        stack(pairs, num_follows=F.col("_n"), distinct_followers=one),
        stack(forum.replies, num_replies=one,
              num_top_level=F.when(F.col("parent_id").isNull(), one).otherwise(zero)),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    totals = stacked.groupBy(F.col("question_id").alias("_qid")).agg(*[F.sum(c).alias(c) for c in cols])
    q = forum.questions.select("id", "user_id")
    u = forum.users.select(F.col("id").alias("_uid"), "fname", "lname")
    joined = (q.join(totals, q["id"] == totals["_qid"], "left")
               .join(u, q["user_id"] == u["_uid"], "left"))
    return joined.select(
        F.col("id").alias("question_id"),
        F.col("fname").alias("author_fname"), F.col("lname").alias("author_lname"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in cols],
    )


QUESTION_ENGAGEMENT_SUMMARY_SQL = """
WITH lk AS (SELECT l.question_id, COUNT(*) AS n FROM question_likes l JOIN users u ON u.id = l.user_id GROUP BY 1),
fo AS (SELECT f.question_id, COUNT(*) AS n, COUNT(DISTINCT f.user_id) AS d
       FROM question_follows f JOIN users u ON u.id = f.user_id GROUP BY 1),
rp AS (SELECT question_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE parent_id IS NULL) AS t FROM replies GROUP BY 1)
SELECT q.id AS question_id, u.fname AS author_fname, u.lname AS author_lname,
       COALESCE(lk.n, 0) AS num_likes, COALESCE(fo.n, 0) AS num_follows,
       COALESCE(fo.d, 0) AS distinct_followers, COALESCE(rp.n, 0) AS num_replies,
       COALESCE(rp.t, 0) AS num_top_level
FROM questions q
LEFT JOIN users u ON u.id = q.user_id
LEFT JOIN lk ON lk.question_id = q.id
LEFT JOIN fo ON fo.question_id = q.id
LEFT JOIN rp ON rp.question_id = q.id
"""


def top_questions_per_author(forum: Forum, k: int = 3) -> DataFrame:
    """Each existing author's ``k`` most-liked questions, ties by lower question id.

    ``row_number() <= k`` over a per-author window is planned with a
    per-partition group limit before the shuffle, so an author with many
    questions sends at most ``k`` rows per map task.
    """
    asked = having_key(forum.questions.select("id", "user_id"), "user_id", forum.users)
    counts = likes_per_question(forum).withColumnRenamed("question_id", "_qid")
    scored = asked.join(counts, asked["id"] == counts["_qid"], "left").select(
        "user_id", F.col("id").alias("question_id"),
        F.coalesce("num_likes", F.lit(0)).alias("num_likes"))
    w = Window.partitionBy("user_id").orderBy(F.desc("num_likes"), F.asc("question_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), "question_id", "num_likes")


TOP_QUESTIONS_PER_AUTHOR_SQL = """
WITH lk AS (SELECT l.question_id, COUNT(*) AS n FROM question_likes l JOIN users u ON u.id = l.user_id GROUP BY 1),
s AS (SELECT q.user_id, q.id AS question_id, COALESCE(lk.n, 0) AS num_likes
      FROM questions q JOIN users u ON u.id = q.user_id LEFT JOIN lk ON lk.question_id = q.id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY num_likes DESC, question_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, question_id, num_likes FROM r WHERE rank <= 3
"""


def most_replied_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing questions with the most replies at any depth."""
    counts = count_by(forum.replies, "question_id", "num_replies")
    return _top_questions(forum, counts, "num_replies", n, ["id", "title", "user_id"])


MOST_REPLIED_QUESTIONS_SQL = """
SELECT q.id, q.title, q.user_id, COUNT(*) AS num_replies
FROM replies r JOIN questions q ON q.id = r.question_id
GROUP BY q.id, q.title, q.user_id
ORDER BY num_replies DESC, q.id
LIMIT 10
"""


def most_active_repliers(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing users who wrote the most replies, ties by lower id."""
    u = forum.users
    counts = having_key(count_by(forum.replies, "user_id", "num_replies"), "user_id", u)
    ranked = first_rows(counts.orderBy(F.desc("num_replies"), F.asc("user_id")), n)
    joined = u.join(ranked, u["id"] == ranked["user_id"], "inner")
    return joined.select(u["id"], u["fname"], u["lname"], ranked["num_replies"]).orderBy(
        F.desc("num_replies"), F.asc("id"))


MOST_ACTIVE_REPLIERS_SQL = """
SELECT u.id, u.fname, u.lname, COUNT(*) AS num_replies
FROM replies r JOIN users u ON u.id = r.user_id
GROUP BY u.id, u.fname, u.lname
ORDER BY num_replies DESC, u.id
LIMIT 10
"""


def co_liked_questions(forum: Forum, min_common: int = 3, max_likes_per_user: int = 500) -> DataFrame:
    """Pairs of questions liked by at least ``min_common`` of the same ordinary users.

    An ordinary user likes at most ``max_likes_per_user`` distinct questions;
    busier users are left out entirely, which bounds the pairs any one user
    contributes. Questions with fewer than ``min_common`` ordinary likers are
    dropped before pairing, and pairs are counted with a map-side partial
    aggregation.
    """
    likes = having_key(counted_likes(forum), "question_id", forum.questions)
    distinct = likes.select("user_id", "question_id").distinct()
    per_user = distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    ordinary_ids = per_user.filter(F.col("_n") <= max_likes_per_user).select(F.col("user_id").alias("_u"))
    ordinary = distinct.join(ordinary_ids, distinct["user_id"] == ordinary_ids["_u"], "left_semi")
    # A question liked by fewer than min_common ordinary users is in no
    # qualifying pair, so it is dropped before pairing (an exact pruning).
    liked_enough = (ordinary.groupBy(F.col("question_id").alias("_q")).agg(F.count(F.lit(1)).alias("_k"))
                    .filter(F.col("_k") >= min_common).select("_q"))
    ordinary = ordinary.join(liked_enough, ordinary["question_id"] == liked_enough["_q"], "left_semi")
    a = ordinary.select(F.col("user_id").alias("u"), F.col("question_id").alias("q1"))
    b = ordinary.select(F.col("user_id").alias("v"), F.col("question_id").alias("q2"))
    pairs = a.join(b, (a["u"] == b["v"]) & (a["q1"] < b["q2"]), "inner")
    counted = pairs.groupBy("q1", "q2").agg(F.count(F.lit(1)).alias("common_users"))
    return counted.filter(F.col("common_users") >= min_common)


CO_LIKED_QUESTIONS_SQL = """
WITH d AS (SELECT DISTINCT l.user_id, l.question_id FROM question_likes l
           JOIN users u ON u.id = l.user_id JOIN questions q ON q.id = l.question_id),
o AS (SELECT d.* FROM d JOIN (SELECT user_id FROM d GROUP BY 1 HAVING COUNT(*) <= 500) k USING (user_id))
SELECT a.question_id AS q1, b.question_id AS q2, COUNT(*) AS common_users
FROM o a JOIN o b ON a.user_id = b.user_id AND a.question_id < b.question_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""
