"""Dealing documents to shards of even size that keep linked documents together.

Documents with the same link, such as equal texts, should share a shard. This is
balanced label propagation: every document starts on a shard drawn from its id,
and in each round the documents of a link move to the shard where most of their
bytes already are, as far as that shard's quota allows. Links that find no room
try the next shard of theirs in the next round.

What is too large to be moved about freely goes first: links and documents above
a hundredth of a shard, of which there can't be many, take the emptiest shards.
A link larger than a shard is divided among as few as can hold it. What has no
link goes last and fills the shards up to one level.
"""

from __future__ import annotations

import heapq
from bisect import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.keys import running_total
from agora.session import materialize

FULL = 0.95  # how much of a shard one part of a divided link may take
LARGE = 0.01  # of a shard: at most 100 links for each shard are larger
TURNS = 256
BUCKETS = 1024  # for each shard


def drawn(parts: int | Column, *values) -> Column:
    """A number from 0 to ``parts`` - 1, the same for equal values."""
    return F.pmod(F.xxhash64(*values), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def divide_links(docs: DataFrame, capacity: float) -> DataFrame:
    """``docs`` with ``group``: its link, or a part of it where the link fills more than a shard."""
    sizes = docs.groupBy("link").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > FULL * capacity)
    parts = [(F.lit(link), F.lit(int(size / (FULL * capacity)) + 1)) for link, size in sizes.where("link is not null").collect()]  # fewer than shards / FULL
    alone = F.xxhash64(F.lit("alone"), "key")
    if not parts:
        return docs.withColumn("group", F.coalesce("link", alone))
    part = drawn(F.coalesce(F.element_at(F.create_map(*[x for pair in parts for x in pair]), F.col("link")), F.lit(1)), F.lit("part"), "key")
    return docs.withColumn("group", F.when(F.col("link").isNull(), alone).when(part == 0, F.col("link")).otherwise(F.xxhash64("link", part)))


def place_large(large: DataFrame, loads: list[float]) -> dict[int, int]:
    """Homes of the large groups, largest first, each on the emptiest shard. Adds them to ``loads``."""
    shards = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(shards)
    homes = {}
    for group, size in large.select("group", "bytes").orderBy(F.desc("bytes"), "group").collect():  # at most shards / LARGE
        load, shard = shards[0]
        heapq.heapreplace(shards, (load + size, shard))
        homes[group], loads[shard] = shard, load + size
    return homes


def propagate(waiting: DataFrame, loads: list[float], capacity: float) -> tuple[list[DataFrame], DataFrame]:
    """Moves groups together until no shard they have a document on has room. Adds them to ``loads``.

    ``waiting`` has ``group``, ``bytes`` and ``places`` (``held`` bytes, ``shard``).
    Returns ``group`` and ``home`` of those that moved, and the groups still waiting.
    """
    moved = []
    while True:
        room = F.array(*[F.lit(float(capacity - load)) for load in loads])
        open_places = F.filter("places", lambda place: F.get(room, place["shard"]) >= F.col("bytes"))
        best = F.array_max(F.transform(open_places, lambda place: F.struct(
            place["held"].alias("held"), F.xxhash64(F.col("group"), place["shard"]).alias("tie"), place["shard"].alias("shard"))))
        wishes = waiting.select("group", "bytes", "places", best["shard"].alias("wish"), drawn(TURNS, F.lit("turn"), "group").alias("turn"))
        # The quota: groups come in turns, and a shard takes those whose turn is over before it is full.
        turns = wishes.where("wish is not null").groupBy("wish", "turn").agg(F.sum("bytes").alias("asked"))
        upto = F.sum("asked").over(Window.partitionBy("wish").orderBy("turn"))
        taken = turns.withColumn("upto", upto).where(F.col("upto") <= F.get(room, F.col("wish"))).select("wish", "turn", F.col("wish").alias("home"))
        state = materialize(wishes.join(F.broadcast(taken), ["wish", "turn"], "left").select("group", "bytes", "places", "home"), "shard-round")
        new = state.where("home is not null")
        gained = new.groupBy("home").agg(F.sum("bytes")).collect()  # a row per shard
        for shard, size in gained:
            loads[shard] += int(size)
        waiting = state.where("home is null")
        if not gained:
            return moved, waiting
        moved.append(new.select("group", "home"))


def fill_evenly(sizes: list[tuple[int, int]], loads: list[float]) -> dict[int, int]:
    """A shard for each bucket of small groups, so that all shards come close to one level."""
    lowest, left = sorted(loads), sum(size for _, size in sizes)
    level = min((left + sum(lowest[:n])) / n for n in range(1, len(loads) + 1))
    ends = list(accumulate(max(level - load, 0) for load in loads))
    homes, before = {}, 0
    for bucket, size in sizes:
        homes[bucket] = min(bisect(ends, before + size / 2), len(loads) - 1)
        before += size
    return homes


def deal_to_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the document's place in its shard (from 0, without gaps, by ``key``).

    ``docs`` has ``size`` and ``link``; documents with equal links belong
    together, one with a null link stands alone. Each shard comes within about a
    hundredth of the mean size, unless single documents are larger than that.
    Rows with equal keys and links share a shard. Columns of these names are
    replaced. An empty table stays empty.
    """
    doc = F.struct(*[name for name in docs.columns if name not in ("shard", "slot")])
    rows = docs.select(F.col(key).alias("key"), "size", "link", doc.alias("doc"))
    total = rows.agg(F.sum("size")).first()[0]
    capacity = max(int(total or 0), 1) / shards
    grouped = materialize(divide_links(rows, capacity), "shard-groups")
    held = grouped.groupBy("group", drawn(shards, F.lit("start"), "key").alias("shard")).agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("docs"))
    groups = materialize(held.groupBy("group").agg(F.sum("held").alias("bytes"), F.sum("docs").alias("docs"),
                                                   F.collect_list(F.struct("held", "shard")).alias("places")), "shard-links")
    large, loads = F.col("bytes") > LARGE * capacity, [0.0] * shards
    homes = place_large(groups.where(large), loads)
    moved, waiting = propagate(groups.where(~large & (F.col("docs") > 1)), loads, capacity)

    bucket = drawn(shards * BUCKETS, F.lit("bucket"), "group")
    rest = groups.where(~large & (F.col("docs") == 1)).select("group", "bytes").union(waiting.select("group", "bytes"))
    sizes = rest.groupBy(bucket.alias("bucket")).agg(F.sum("bytes").cast("long")).orderBy("bucket").collect()  # at most shards * BUCKETS
    buckets = fill_evenly([tuple(row) for row in sizes], loads)
    spark = docs.sparkSession
    known = spark.createDataFrame(list(homes.items()), "group long, home int")
    for part in moved:
        known = known.union(part)
    ends = spark.createDataFrame(list(buckets.items()), "bucket int, fill int")
    placed = grouped.join(known, "group", "left").withColumn("bucket", bucket).join(F.broadcast(ends), "bucket", "left")
    dealt = placed.select("key", "doc", F.coalesce("home", "fill").alias("shard"), F.lit(1).alias("one"))
    return running_total(dealt, ["shard"], "key", "one", "slot").select("doc.*", "shard", F.col("slot").cast("long"))
