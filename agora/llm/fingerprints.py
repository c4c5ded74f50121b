"""Order MinHash fingerprints: likeness that sees the order of a text, as edit distance does.

A text's k-mers (``k`` words in a row) are numbered by occurrence, so repeats
count. Each of ``sketches`` random orders of all numbered k-mers selects the
``picked`` least ones; they are put back into text order and hashed as a
tuple. Two texts agree in a sketch only if the same k-mers are selected and
stand in the same order. The share of sketches that agree is the likeness.

Order ``j`` begins with the k-mers in the ``j``-th part of the hash range, by
hash; all others follow by a hash of their own for this order. A long text has
enough k-mers in every part, so it is hashed and sorted once, whatever the
number of sketches. Only short texts need the others, and their sketches are
independent too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.text import bind, count_below, halving_steps, words

PLACE_BITS = 24  # of a packed k-mer: its place in the text; the 39 bits above hold its hash
HASHES = (1 << 39) - 1


def packed(hashed: Column, place: Column) -> Column:
    """A hash and a place as one number, so that sorting compares plain numbers. Places wrap after 2**24 words."""
    return F.shiftleft(hashed.bitwiseAND(F.lit(HASHES)), PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def numbered_kmers(tokens: Column, k: int) -> Column:
    """The k-mers, packed and ascending. One that occurred before is hashed with how often. Under ``k`` words are one k-mer."""
    starts = F.when(F.size(tokens) == 0, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0))))
    kmers = F.sort_array(F.transform(starts, lambda i: packed(F.xxhash64(*[F.get(tokens, i + j) for j in range(k)]), i)))
    repeats = lambda found, kmer, i: F.coalesce(kmer.bitwiseXOR(F.get(found, i - 1)) < (1 << PLACE_BITS), F.lit(False))

    def number(found: Column, steps: Column) -> Column:
        hashed = lambda kmer: F.shiftright(kmer, PLACE_BITS)
        earlier = lambda kmer, i: i - count_below(found, F.shiftleft(hashed(kmer), PLACE_BITS), steps)
        return F.sort_array(F.transform(found, lambda kmer, i: F.when(
            repeats(found, kmer, i), packed(F.xxhash64(hashed(kmer), earlier(kmer, i)), kmer)).otherwise(kmer)))

    any_repeats = lambda found: F.size(F.filter(found, lambda kmer, i: repeats(found, kmer, i))) > 0
    return bind(kmers, lambda found: F.when(any_repeats(found), bind(halving_steps(F.size(found)), lambda steps: number(found, steps))).otherwise(found))


def order_minhash(text: Column, k: int = 3, picked: int = 2, sketches: int = 64) -> Column:
    """The fingerprint as an array of ``sketches`` 32-bit numbers; empty for a text without words."""
    width = (HASHES + 1) // sketches
    points = F.array(*[F.lit(width * j << PLACE_BITS) for j in range(sketches)])

    def least(kmers: Column, start: Column, point: Column) -> Column:
        """The first k-mers in the order that begins at ``point``; ``start`` k-mers lie below it."""
        end = point + F.lit((width << PLACE_BITS) - 1)
        rank = lambda kmer: F.when(kmer.between(point, end), kmer).otherwise(F.xxhash64(F.shiftright(kmer, PLACE_BITS), point))
        ranked = F.transform(kmers, lambda kmer: F.struct((~kmer.between(point, end)).alias("outside"), rank(kmer).alias("rank"), kmer.alias("kmer")))
        enough = F.coalesce(F.get(kmers, start + picked - 1) <= end, F.lit(False))
        return F.when(enough, F.slice(kmers, start + 1, picked)).otherwise(F.slice(F.sort_array(ranked)["kmer"], 1, picked))

    def sketch(kmers: Column, steps: Column, point: Column) -> Column:
        chosen = bind(count_below(kmers, point, steps), lambda start: least(kmers, start, point))
        by_place = F.sort_array(F.transform(chosen, lambda kmer: F.struct(kmer.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)), F.shiftright(kmer, PLACE_BITS).alias("hash"))))
        return F.xxhash64(by_place["hash"]).bitwiseAND(F.lit(0xFFFFFFFF))

    signed = lambda kmers: F.when(F.size(kmers) == 0, F.array().cast("array<bigint>")).otherwise(
        bind(halving_steps(F.size(kmers)), lambda steps: F.transform(points, lambda point: sketch(kmers, steps, point))))
    return bind(bind(words(text), lambda tokens: numbered_kmers(tokens, k)), signed)


def likeness(left: Column, right: Column) -> Column:
    """The share of sketches in which two fingerprints agree. Two empty ones are alike (1), an empty and another are not (0)."""
    agreeing = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))
    return F.when(F.size(left) + F.size(right) == 0, F.lit(1.0)).otherwise(agreeing / F.greatest(F.size(left), F.size(right)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: the ``columns`` of the document with the next lower ``doc_id``; after the lowest comes the highest.

    The ids are cut into as many ranges as the session has shuffle partitions,
    each ending at an existing id. Only the last document of a range needs one
    from outside, so the highest document of every range is also sent to the
    range above it. A null id counts as the lowest; rows with equal ids follow
    the order of their texts.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.select(F.percentile_approx(key, [(i + 1) / count for i in range(count)], 10 * count)).first()[0]
    ends = sorted(set(ends or []))
    if not ends:
        return docs.withColumn("next", F.struct(*columns))
    limits = F.array(*[F.lit(end) for end in ends])
    own = count_below(limits, key)
    spot = lambda part, guest: F.struct(part.cast("int").alias("part"), F.lit(guest).alias("guest"))
    spots = F.when(key == F.get(limits, own), F.array(spot(own, False), spot((own + 1) % len(ends), True))).otherwise(F.array(spot(own, False)))
    dealt = docs.withColumn("spot", F.explode(spots))
    order = Window.partitionBy("spot.part").orderBy("spot.guest", F.desc(key), F.desc("text"))
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("spot.guest")).drop("spot")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text with its second half replaced by the start of the next document, and compare.

    Columns: ``doc_id``, ``n_chars``, ``edited`` (text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document). A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = with_next(texts.withColumn("print", order_minhash(F.col("text"))), ["text", "print"])
    half = F.expr("char_length(text) div 2").cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next.text", F.lit(1), half))
    both = printed.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", F.col("next.print").alias("next"))
    both = both.withColumn("edited_print", order_minhash(F.col("edited")))
    return both.select("doc_id", "n_chars", "edited", as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next")).alias("near_next"))
