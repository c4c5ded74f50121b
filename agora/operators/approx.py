"""Approximate aggregates: distinct counts, percentiles and heavy hitters.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``):
each task builds one sketch per group and only sketches cross the shuffle,
not every distinct (group, user) pair, so a question followed by a third
of all users costs one sketch per task. A sketch of a small group keeps its
hashed entries in a short list, so small counts come out exact and small
groups stay small; only large groups grow to the full 2^lg_k registers.
(The older ``approx_count_distinct`` always allocates every register and
merges two users that land in one register, so a group of two can report
one.) Percentiles use ``percentile_approx`` (a mergeable quantile summary),
so no global sort of the population is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import count_by, having_key
from agora.operators.metrics import counted_follows, num_likes
from agora.sources.forum import Forum

# log2 of the register count of a full sketch: 2^12 registers give a
# relative standard error near 1.6% on large groups.
FOLLOWER_LG_K = 12
# One sketch only, so a finer one (2^14 registers, about 0.8%) costs nothing.
TOTAL_LG_K = 14
# Rank error of percentile_approx is at most N / accuracy.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def _estimate(column: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_followers(forum: Forum, lg_k: int = FOLLOWER_LG_K) -> DataFrame:
    """Estimated distinct followers (existing users) per followed question_id."""
    follows = counted_follows(forum)
    return follows.groupBy("question_id").agg(_estimate("user_id", lg_k).alias("approx_followers"))


def approx_distinct_likers_total(forum: Forum, lg_k: int = TOTAL_LG_K) -> DataFrame:
    """Estimated number of distinct existing users who liked anything."""
    likers = having_key(forum.question_likes.select("user_id"), "user_id", forum.users)
    return likers.agg(_estimate("user_id", lg_k).alias("approx_likers"))


def approx_likes_percentiles(forum: Forum, percentiles: list[float] | None = None,
                             accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of likes per question, zero-like questions included."""
    ps = percentiles or PERCENTILES
    values = num_likes(forum)
    summary = values.agg(F.percentile_approx("num_likes", ps, accuracy).alias("_v"))
    pairs = summary.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p).cast("double") for p in ps]).alias("percentile"),
        F.col("_v").alias("num_likes"))).alias("_p"))
    return pairs.select(F.col("_p.percentile").alias("percentile"),
                        F.col("_p.num_likes").cast("bigint").alias("num_likes"))


def approx_most_followed(forum: Forum, share: float = 0.01) -> DataFrame:
    """Questions holding at least ``share`` of all counted follows, with their follow counts.

    Counts per question are exact (a partial aggregation is already cheap);
    the total is a scalar subquery, so the threshold needs no driver round
    trip.
    """
    follows = having_key(counted_follows(forum), "question_id", forum.questions)
    counts = count_by(follows, "question_id", "est_follows")
    total = counts.select(F.sum("est_follows")).scalar()
    return counts.filter(F.col("est_follows") >= total * F.lit(share))


APPROX_DISTINCT_FOLLOWERS_EXACT_SQL = """
SELECT f.question_id, COUNT(DISTINCT f.user_id) AS followers
FROM question_follows f JOIN users u ON u.id = f.user_id GROUP BY 1
"""

APPROX_DISTINCT_LIKERS_TOTAL_EXACT_SQL = """
SELECT COUNT(DISTINCT l.user_id) AS likers FROM question_likes l JOIN users u ON u.id = l.user_id
"""

APPROX_MOST_FOLLOWED_EXACT_SQL = """
WITH c AS (SELECT f.question_id, COUNT(*) AS n FROM question_follows f
           JOIN users u ON u.id = f.user_id JOIN questions q ON q.id = f.question_id GROUP BY 1)
SELECT question_id, n, (SELECT SUM(n) FROM c) AS total FROM c
"""

APPROX_LIKES_POPULATION_SQL = """
SELECT q.id AS question_id, COUNT(u.id) AS num_likes
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id LEFT JOIN users u ON u.id = l.user_id
GROUP BY q.id
"""
