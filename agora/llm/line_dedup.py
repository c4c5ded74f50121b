"""Removing passages that repeat across a corpus, by runs and content-defined chunks of lines.

Two kinds of passages are compared, and either goes where it stands again:

- Runs of lines with over 50 words, however short the lines: from each line
  down, and from each line up, the shortest such run. Together they cover any
  repeated run of whole lines with over 50 words, wherever it begins and ends.
- Chunks: a text is cut between lines where a rolling hash over the last two
  lines hits a fixed pattern, so that many shorter passages are found as well.
  Short lines form chunks of about four lines; a long line is always a chunk
  of its own. A single short line never repeats alone: headings and phrases
  that many texts share stay.

Hashes find the passages that repeat; their bytes are compared before anything
is removed. Of equal passages, the one with the lowest ``doc_id``, then the
first in its text, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import WHITE_SPACE, bind, count_below, halving_steps, word_count
from agora.session import materialize


def span(first: Column, last: Column) -> Column:
    """The numbers of a passage's first and last line as one number, which arrays compare by hash."""
    return F.shiftleft(first.cast("long"), 32).bitwiseOR(last.cast("long"))


def first_line(passage: Column) -> Column:
    return F.shiftright(passage, 32).cast("int")


def last_line(passage: Column) -> Column:
    return passage.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def lines_of(lines: Column, passage: Column) -> Column:
    return F.slice(lines, first_line(passage) + 1, last_line(passage) - first_line(passage) + 1)


def chunks(lines: Column, long_chars: int, spread: int) -> Column:
    """The spans of the chunks that are a long line or have several lines with words."""

    def opens(i: Column) -> Column:
        above, line = F.get(lines, i - 1), F.get(lines, i)
        rolled = F.pmod(F.xxhash64(above, F.get(lines, i - 2)), F.lit(spread)) == 0
        return (i == 0) | (F.char_length(line) >= long_chars) | (F.char_length(above) >= long_chars) | F.coalesce(rolled, F.lit(False))

    def counts(chunk: Column) -> Column:
        full = F.size(F.filter(lines_of(lines, chunk), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
        return (full > 1) | (F.char_length(F.get(lines, first_line(chunk))) >= long_chars)

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), opens)
    return F.filter(bind(starts, lambda found: F.transform(found, lambda own, i: span(own, F.coalesce(F.get(found, i + 1), F.size(lines)) - 1))), counts)


def runs(lines: Column, least_words: int) -> Column:
    """The spans of the shortest runs with ``least_words`` words or more, from each line with words down and up."""
    full = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("line"), word_count(line).alias("words"))), lambda x: x["words"] > 0)

    def find(full: Column, total: Column, steps: Column) -> Column:
        """``total``: the words up to and including each full line."""
        down = lambda words, i: span(full[i]["line"], F.get(full, count_below(total, words - full[i]["words"] + least_words, steps))["line"])
        up = lambda words, i: F.when(words >= least_words, span(F.get(full, count_below(total, words - least_words + 1, steps))["line"], full[i]["line"]))
        return F.filter(F.concat(F.transform(total, down), F.transform(total, up)), lambda run: run.isNotNull())

    def add_up(full: Column, steps: Column) -> Column:
        """Running totals: after adding what stands 1, 2, 4, ... places before, each number holds the sum of all up to it."""
        return F.aggregate(steps, full["words"], lambda sums, step: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))

    return bind(full, lambda own: bind(halving_steps(F.size(own)), lambda steps: bind(add_up(own, steps), lambda total: find(own, total, steps))))


def passages(text: Column, long_chars: int, spread: int, least_words: int) -> Column:
    """All passages of a text to compare with others: ``span`` and ``hash``."""

    def hashed(lines: Column) -> Column:
        found = F.array_union(chunks(lines, long_chars, spread), runs(lines, least_words))
        return bind(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: F.transform(
            found, lambda passage: F.struct(passage.alias("span"), F.xxhash64(lines_of(hashes, passage)).alias("hash"))))

    return bind(F.split(text, "\n"), hashed)


def without(text: Column, removed: Column) -> Column:
    """``text`` without the lines of the spans ``removed``, and ``n``: how many lines that are."""
    gone = F.flatten(F.transform(removed, lambda passage: F.sequence(first_line(passage), last_line(passage))))
    return bind(F.split(text, "\n"), lambda lines: bind(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda kept: F.struct(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n"))))


def drop_repeated_chunks(docs: DataFrame, long_chars: int = 200, spread: int = 4, least_words: int = 51) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and ``n_removed``: how many lines a text lost.

    Every row stays, all its other columns unchanged; a text of which every
    passage stands elsewhere becomes empty. A null text stays null. Rows equal in
    id and text count as one document and are treated alike. A null id comes
    after all others. In one text, a passage that overlaps its first occurrence
    stays. (Two different passages with the same 64-bit hash would both stay.)
    """
    order, digest = F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.xxhash64("text")
    places = docs.where("text is not null").select(
        order.alias("doc"), digest.alias("digest"), F.explode(passages(F.col("text"), long_chars, spread, least_words)).alias("passage"))
    places = materialize(places.select("passage.hash", F.struct("doc", "digest", "passage.span").alias("at")), "passages")
    repeated = places.groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    elsewhere = (F.col("at.doc") != F.col("first.doc")) | (F.col("at.digest") != F.col("first.digest"))
    later = elsewhere | (first_line(F.col("at.span")) > last_line(F.col("first.span")))
    found = places.join(repeated, "hash").withColumn("later", later).where("later or at = first").groupBy("at.doc", "at.digest").agg(
        F.collect_set(F.struct("at.span", "hash", "later")).alias("found"))
    found = materialize(found, "repeated")

    read = lambda lines: F.transform("found", lambda x: F.struct(x["hash"].alias("hash"), F.array_join(lines_of(lines, x["span"]), "\n").alias("text")))
    texts = docs.select(order.alias("doc"), digest.alias("digest"), "text").join(found, ["doc", "digest"]).select(F.inline(bind(F.split("text", "\n"), read)))
    differing = texts.groupBy("hash").agg((F.min("text") != F.max("text")).alias("differ")).where("differ").agg(F.collect_set("hash").alias("differing"))

    rows = docs.select(F.struct("*").alias("row"), order.alias("doc"), digest.alias("digest")).join(found, ["doc", "digest"], "left").crossJoin(F.broadcast(differing))
    removed = F.transform(F.filter("found", lambda x: x["later"] & ~F.array_contains("differing", x["hash"])), lambda x: x["span"])
    same = F.struct(F.col("row.text").alias("text"), F.lit(0).alias("n"))
    new = bind(removed, lambda spans: F.when(F.size(spans) > 0, without(F.col("row.text"), spans)).otherwise(same))
    return rows.select("row", new.alias("new")).select(
        *[F.col("new.text").alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns], F.col("new.n").alias("n_removed"))
