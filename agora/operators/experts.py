"""Users ranked by how much others rely on their replies.

A reply is a vote by the asker of its question for the replier. A user's score is
a small equal share plus what their voters pass on: each voter hands the damped
part of their own score to those they voted for, in proportion to the votes, and
users who never voted hand theirs to everyone.

The scores are ``y / sum(y)`` with ``y = 1 + damping * (votes received, weighted
by the voters' y)``, because what everyone gets alike only scales the result. So
the shares of users without votes need no rounds. ``y`` is summed up step by step,
and only for users who both got and gave votes: nobody else's changes are passed
on. All others follow from them at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from agora.functions.keys import having_key
from agora.session import materialize
from agora.sources.forum import Forum


def reply_votes(forum: Forum) -> DataFrame:
    """(asker, replier, votes) for different existing users; every reply counts, at any depth."""
    given = forum.replies.groupBy("question_id", F.col("user_id").alias("replier")).agg(F.count(F.lit(1)).alias("n"))
    asked = forum.questions.select(F.col("id").alias("question_id"), F.col("user_id").alias("asker"))
    votes = given.join(asked, "question_id").filter("asker != replier").groupBy("asker", "replier").agg(F.sum("n").alias("votes"))
    return having_key(having_key(votes, "asker", forum.users), "replier", forum.users)


def expert_ranking(forum: Forum, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """(user_id, votes, score) for every user; scores sum to 1 and lie within ``tolerance`` of the exact ones.

    Each step adds ``d``, what the last step's additions pass on. If every user's
    ``d`` is between ``low`` and ``high`` times their last one, so it is in all later
    steps, and between ``d * low / (1 - low)`` and ``d * high / (1 - high)`` is still
    to come. The steps end when half the distance of the two is below the tolerance
    for every user; their middle is added. The votes stay where they are, by asker,
    and only what is passed on moves.
    """
    votes = materialize(reply_votes(forum), "votes")
    given = materialize(votes.groupBy(F.col("asker").alias("user_id")).agg((damping / F.sum("votes")).alias("part")), "votes-given")
    passing = votes.join(given.select("user_id", F.lit(True).alias("asks")), votes["replier"] == given["user_id"], "left")
    partitions = int(forum.users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = passing.select("asker", "replier", "votes", F.coalesce("asks", F.lit(False)).alias("asks")).repartition(partitions, "asker").persist()
    try:
        scored = materialize(_scores(forum, links, given, tolerance), "expert-scores")
    finally:
        links.unpersist()
    total = scored.select(F.sum("y")).scalar()
    return scored.select("user_id", "votes", (F.col("y") / total).alias("score"))


def _passed_on(links: DataFrame, amounts: DataFrame, *more: Column) -> DataFrame:
    """(replier, passed): what repliers get of ``amounts`` (user_id, amount for each vote given)."""
    return links.join(amounts, links["asker"] == amounts["user_id"]).groupBy("replier").agg(F.sum(F.col("votes") * F.col("amount")).alias("passed"), *more)


def _scores(forum: Forum, links: DataFrame, given: DataFrame, tolerance: float) -> DataFrame:
    """(user_id, votes, y) for every user."""
    inner = links.filter("asks").select("asker", "replier", "votes")
    first = _passed_on(inner, given.select("user_id", F.col("part").alias("amount")))
    state = materialize(first.join(given, first["replier"] == given["user_id"]).select(
        "user_id", "part", (1 + F.col("passed")).alias("y"), F.col("passed").alias("d")), "experts")
    while True:
        passed = _passed_on(inner, state.filter("d > 0").select("user_id", (F.col("part") * F.col("d")).alias("amount")))
        d = F.coalesce("passed", F.lit(0.0))
        stepped = state.join(passed, state["user_id"] == passed["replier"], "left").select(
            "user_id", "part", (F.col("y") + d).alias("y"), d.alias("d"), F.try_divide(d, "d").alias("ratio"))
        seen = Observation()
        measured = stepped.observe(seen, F.min("ratio").alias("low"), F.max("ratio").alias("high"), F.max(F.col("d") / F.col("y")).alias("added"))
        state = materialize(measured.drop("ratio"), "experts")
        low, high, most = (seen.get[name] or 0.0 for name in ("low", "high", "added"))
        if high < 1:
            least, greatest = low / (1 - low), high / (1 - high)
            # The sum that the scores are divided by is off by at most as much again.
            if most * (greatest - least) / 2 <= tolerance / 2:
                break
    ended = state.select("user_id", (F.col("y") + F.col("d") * (least + greatest) / 2).alias("y"))
    amounts = given.join(ended, "user_id", "left").select("user_id", (F.col("part") * F.coalesce("y", F.lit(1.0))).alias("amount"))
    received = _passed_on(links, amounts, F.sum("votes").alias("votes"))
    users = forum.users.select(F.col("id").alias("user_id"))
    return users.join(received, users["user_id"] == received["replier"], "left").select(
        "user_id", F.coalesce("votes", F.lit(0)).alias("votes"), (1 + F.coalesce("passed", F.lit(0.0))).alias("y"))
