"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled with a block of words of one
source. Slot ``k`` belongs to the source in whose share of the unit interval
the ``k``-th golden-ratio point falls, so every stretch of the mix holds the
sources in nearly their target shares. The ``r``-th slot of a source takes the
``r``-th block of that source's documents, laid end to end in a shuffled
order and started again when they run out. What no slot names isn't in the mix.

Only ids and sizes are shuffled. A source holding most rows is spread over
many tasks: its running totals are summed in chunks, and what is planned for
it is joined in salted copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.keys import running_total
from agora.llm.text import word_count
from agora.session import materialize

GOLDEN = 1327217885  # 2**31 divided by the golden ratio
CELLS = 4096
SALTS = 64
SURPLUS = 1 / 64


def source_targets(sized: DataFrame, weights: Sequence[float], most_passes: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words.

    Sources in code-point order (null last) take ``weights`` in turn and share
    the words of all. No target exceeds ``most_passes`` times its source; what
    is above goes to the others by weight. That is one common level: a source
    gets ``weight * level`` or its limit, and the level that uses every word is
    the highest of those found when 0, 1, 2, ... sources stand at their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place - 1, F.lit(len(weights)))))
    limit = most_passes * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    target = F.least(limit.cast("double"), F.col("weight") * F.max("level").over(Window.partitionBy()))
    return levels.select("source", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``source``, ``slot`` and ``block``: which source each slot takes from, and which of its blocks.

    Slots 0, -1, ... open the mix with one block of every source, so that
    none is too small to be in it. The schedule is a little longer than the
    mix, for sources that the points serve late; the others are done by then.
    """
    spark = targets.sparkSession
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    upto = F.sum("target").over(Window.orderBy(F.asc_nulls_last("source"))) / F.lit(total or 1.0)
    shares = targets.where("target > 0").select("source", upto.alias("high")).withColumn(
        "low", F.lag("high", 1, 0.0).over(Window.orderBy("high", F.asc_nulls_last("source"))))  # a row per source
    # Points and shares meet in the cells of a grid, so no slot looks at all sources.
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1)).cast("int")
    spread = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = F.pmod(F.pmod("id", F.lit(1 << 31)) * GOLDEN, F.lit(1 << 31)) / float(1 << 31)
    length = int(total * (1 + SURPLUS) // block_words) + 1 if total else 0
    slots = spark.range(1, length + 1).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", cell(F.col("point")))
    drawn = slots.join(spread, "cell").where("low <= point and point < high").select("source", "slot")
    opening = shares.select("source", (1 - F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))).cast("long").alias("slot"))
    ranked = running_total(materialize(opening.union(drawn).withColumn("one", F.lit(1)), "slots"), ["source"], "slot", "one", "block")
    return ranked.select("source", "slot", F.col("block").cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3, block_words: int | None = None,
                seed: int = 0) -> DataFrame:
    """The mix: a row for each part of a document that a slot takes.

    Columns: ``doc_id``, ``source``, ``digest`` (of id, source and text),
    ``row`` (a number for each input row), ``size`` (words), ``source_size``,
    ``target``, ``slot``, ``first_word`` and ``n_words`` (the part taken). Sorted
    by ``slot``, the rows are the mix in its order. Parts that no slot takes have
    a null ``slot`` and no words; so has a null or blank text. A source gives as
    many blocks as it has slots, up to its rounded target. Reruns give the same
    mix; repeated rows are documents of their own.

    ``block_words`` is the size of a block: by default a share of all words that
    gives small corpora enough slots, and 256 for large ones.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "source", "text").alias("digest"))
                        .withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = materialize(source_targets(sized, weights, most_passes), "targets")
    if block_words is None:
        total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
        block_words = min(max(int(total) >> 17, 8), 256)
    slots = materialize(schedule(targets, block_words), "schedule")
    placed = running_total(sized.withColumn("order", F.xxhash64(F.lit(seed), "digest")), ["source"], "order", "size", "start")
    salted = placed.withColumn("salt", F.pmod("order", F.lit(SALTS)).cast("int"))
    plans = targets.select(F.col("source").alias("planned"), "source_size", "target", F.round("target").cast("long").alias("goal"),
                           F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"))
    planned = salted.join(plans, salted["source"].eqNullSafe(plans["planned"]) & (salted["salt"] == plans["part"]), "left")
    # Laid end to end again and again, a document starts at start, start + source_size, ...
    begins = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda i: F.col("start") + i * F.col("source_size")),
                      lambda begin: (begin < F.col("goal")) & (F.col("size") > 0))
    passes = planned.withColumn("begin", F.explode_outer(begins))
    passes = passes.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("goal")))
    blocks = F.when(F.col("begin").isNotNull(), F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}")))
    parts = passes.withColumn("block", F.explode_outer(blocks))
    low = F.greatest("begin", F.col("block") * block_words)
    high = F.least("end", (F.col("block") + 1) * block_words)
    parts = parts.withColumns({"first_word": low - F.col("begin"), "n_words": high - low})
    return parts.join(slots, parts["source"].eqNullSafe(slots["source"]) & (parts["block"] == slots["block"]), "left").select(
        "doc_id", parts["source"], "digest", "row", "size", "source_size", "target", "slot", "first_word",
        F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0).alias("n_words"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes them, in whole documents: once for each time that their middle word is taken.

    Rows equal in id, source and text are repeated equally often.
    """
    middle = F.expr("size div 2")
    taken = (F.col("first_word") <= middle) & (middle < F.col("first_word") + F.col("n_words"))
    times = mix.groupBy("digest", "row").agg(F.count_if(taken).alias("times")).groupBy("digest").agg(F.max("times").alias("times"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("digest"))
    repeated = rows.join(times.where("times > 0"), "digest")
    return repeated.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")
