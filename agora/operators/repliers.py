"""Who could answer a question that nobody has answered, judged by what they have answered before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.keys import having_key, lacking_key
from agora.functions.lists import best_items
from agora.functions.text import folded
from agora.operators.search import WORD
from agora.session import materialize
from agora.sources.forum import Forum


def best_holders(read: DataFrame, mean: float, experts: int) -> DataFrame:
    """The users who know a word best: (word, user_id, weight, held).

    ``read`` has a row for each question that a user answered: ``user_id`` and
    the question's distinct ``words``, separated by spaces. These rows travel
    whole and are counted where all those of a user have arrived. Users are
    compared a batch at a time, and each batch returns the ``experts`` best for
    each word. So a word may have more rows than that; its ``held`` add up to
    the number of users who know it.

    Memory holds one batch of rows and the words of one user.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    def best(users, words, codes, times, lengths):
        weights = times * 2.2 / (times + 1.2 * (0.25 + 0.75 * lengths / mean))
        order = np.lexsort((users, -weights, codes))
        codes = codes[order]
        places = np.arange(len(codes)) - np.searchsorted(codes, codes)
        held = np.where(places == 0, np.bincount(codes, minlength=1)[codes], 0)
        kept = places < experts
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(codes[kept])), pa.array(users[order][kept]), pa.array(weights[order][kept]), pa.array(held[kept])],
            ["word", "user_id", "weight", "held"])

    def run(batches):
        users, times, texts = np.array([], "int64"), np.array([], "int64"), pa.array([], pa.string())
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = pc.split_pattern(batch["words"], " ")
            users = np.r_[users, np.repeat(batch["user_id"].to_numpy(), lists.value_lengths().to_numpy())]
            coded = pa.concat_arrays([texts, lists.flatten()]).dictionary_encode()
            words, codes = coded.dictionary, coded.indices.to_numpy().astype("int64")
            people, user = np.unique(users, return_inverse=True)
            pairs, place = np.unique(user * len(words) + codes, return_inverse=True)
            times = np.bincount(place, np.r_[times, np.ones(len(codes) - len(times), "int64")]).astype("int64")
            user, codes = np.divmod(pairs, len(words))
            done = np.searchsorted(user, len(people) - 1)  # more rows of the last user may follow
            lengths = np.bincount(user, times)[user]
            yield best(people[user[:done]], words, codes[:done], times[:done], lengths[:done])
            users, times, texts = people[user[done:]], times[done:], words.take(pa.array(codes[done:]))
        yield best(users, texts, np.arange(len(users)), times, np.full(len(users), times.sum()))

    return read.repartition("user_id").sortWithinPartitions("user_id").mapInArrow(run, "word string, user_id long, weight double, held long")


def suggest_repliers(forum: Forum, n: int = 5, telling: int = 25, experts: int = 20) -> DataFrame:
    """Up to ``n`` users for each question without a reply: (question_id, position, user_id, score), ties by lower id.

    A user is known by the words of the questions of others that they replied
    to, each question once. These are ranked like documents in a text search
    (BM25): a word counts the more, the fewer users know it, and the larger its
    share of what a user has answered. A question is looked up by its
    ``telling`` words, the rarest that users know, and for each of them its
    ``experts`` vote, the users for whom it counts most. So neither long
    questions nor common words pair every question with every user. Askers
    aren't suggested for their own questions, nor are users who don't exist. A
    question gets no row if none of its words has been answered before.
    """
    text = folded(F.concat_ws("\n", "title", "body"))
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    words = materialize(forum.questions.select(F.col("id").alias("question_id"), F.col("user_id").alias("asker"), found.alias("found")).select(
        "question_id", "asker", F.size("found").alias("length"), F.array_join("found", " ").alias("words")), "question-words")

    answered = having_key(forum.replies.select("question_id", "user_id").distinct(), "user_id", forum.users)
    read = answered.join(words, "question_id").filter("asker is null or user_id != asker")
    lengths = read.groupBy("user_id").agg(F.sum("length").alias("length"))
    people, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    known = materialize(best_holders(read.filter("length > 0").select("user_id", "words"), mean or 1.0, experts), "known-words")

    # Both tables are written, so that the planner knows whether they are small enough to be sent to the questions.
    holders = materialize(known.groupBy("word").agg(F.sum("held").alias("holders")), "word-holders")
    rarity = F.log(1 + (F.lit(people) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    best = Window.partitionBy("word").orderBy(F.desc("weight"), F.asc("user_id"))
    voters = known.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= experts)
    votes = voters.join(holders, "word").groupBy("word").agg(F.sort_array(F.collect_list(
        F.struct("user_id", (rarity * F.col("weight")).alias("vote")))).alias("votes"))  # at most ``experts`` a word
    votes = materialize(votes, "word-votes")

    replied = forum.replies.select(F.col("question_id").alias("id")).distinct()
    open_words = lacking_key(words.filter("length > 0"), "question_id", replied).select(
        "question_id", "asker", F.explode(F.split("words", " ")).alias("word"))
    rarest = Window.partitionBy("question_id").orderBy("holders", "word")
    open_words = open_words.join(holders, "word").withColumn("place", F.row_number().over(rarest)).filter(F.col("place") <= telling).drop("holders", "place")
    others = F.filter("votes", lambda vote: F.col("asker").isNull() | (vote["user_id"] != F.col("asker")))
    lists = open_words.join(votes, "word").select(F.col("question_id").alias("key"), F.lit(1.0).alias("weight"), others.alias("others")).select(
        "key", "weight", F.col("others.user_id").alias("items"), F.col("others.vote").alias("values"))
    return best_items(lists, n, digits=6).select(
        F.col("key").alias("question_id"), F.col("place").alias("position"), F.col("item").alias("user_id"), "score")
