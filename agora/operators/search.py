"""Ranked text search over questions.

One scan of the text finds, for each question, how often it holds each search
word and how many words it has. These numbers decide the ranking; only the
winners' titles are fetched afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import fold, folded
from agora.operators.pages import with_keys
from agora.session import materialize

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def occurrences(words: Column, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == F.lit(word)))


def search_questions(questions: DataFrame, text: str, n: int = 20) -> DataFrame:
    """The ``n`` questions that match ``text`` best: (position, id, title, score), ties by lower id.

    Words are runs of letters, combining marks and digits in title and body;
    case and Unicode form don't matter. A word counts the more, the fewer
    questions hold it; its repeats count less and less, and less in long
    questions (BM25). Questions without any of the words aren't listed.
    """
    spark = questions.sparkSession
    wanted = [row[0] for row in spark.createDataFrame([(fold(text),)], "t string").select(
        F.explode(F.array_distinct(F.regexp_extract_all("t", F.lit(WORD), F.lit(0))))).collect()]
    content = folded(F.concat_ws("\n", "title", "body"))
    words = F.transform(F.array(F.regexp_extract_all(content, F.lit(WORD), F.lit(0))), lambda found: F.struct(
        F.size(found).cast("bigint").alias("length"),
        F.array(*[occurrences(found, word) for word in wanted]).cast("array<int>").alias("times")))[0]
    counts = materialize(questions.select("id", words.alias("w")).select("id", "w.length", "w.times"), "search")

    stats = counts.agg(F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.get("times", F.lit(i)) > 0) for i in range(len(wanted))]).first()
    total, mean, holding = stats[0], stats[1] or 1.0, stats[2:]
    norm = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(float(mean) or 1.0))
    score = F.lit(0.0)
    for i, held in enumerate(holding):
        times = F.get("times", F.lit(i))
        score = score + F.log(F.lit(1 + (total - held + 0.5) / (held + 0.5))) * 2.2 * times / (times + norm)
    matches = counts.filter(F.exists("times", lambda t: t > 0)).select("id", F.round(score, 6).alias("score"))
    best = materialize(matches.orderBy(F.desc("score"), F.asc("id")).limit(n), "search")
    titles = with_keys(questions.select("id", "title"), "id", best)
    place = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("id")))  # of n rows
    return best.join(titles, "id").select(place.alias("position"), "id", "title", "score")
