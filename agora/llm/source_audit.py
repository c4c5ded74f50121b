"""How far the sources of each language differ in their words, and which words set a source apart.

A word's share in a source is smoothed and kept as a whole number of
billionths, so all sums are exact. The difference of two shares ``p`` and ``q``
counts ``(p - q)**2 / q``, rounded down.

Comparing two sources needs a sum over all words of their language, but few
words occur in both. So the sum starts from the value that it would have if
neither source had any word, and is corrected for the words that one of them
has (a number per share value, not per word) and for those that both have. The
latter come from a frequent-pattern tree: each word is the path of its sources
and shares, in source order, and equal beginnings of paths are one branch that
carries the number of its words. Each node is then compared once with each node
above it, for all words below it together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import materialize

BILLION = 1_000_000_000
MOST_TERMS = 500_000  # terms that a task counts before it hands them on
MOST_PAIRS = 1_000_000
PIECE_BYTES = 1 << 22
# Letters A-Z become small; all other ASCII characters but letters separate words.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def pieces(content: bytes) -> Iterator[bytes]:
    """``content`` cut at spaces into pieces of about ``PIECE_BYTES``."""
    low = 0
    while low < len(content):
        high = content.find(b" ", low + PIECE_BYTES)
        high = len(content) if high < 0 else high
        yield content[low:high]
        low = high


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs``, in parts that are still to be summed."""
    import pyarrow as pa

    def rows(counts: dict, holders: dict):
        for (lang, source), terms in counts.items():
            size, held = len(terms), holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, size), pa.repeat(source, size), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(terms.values(), pa.int64()), pa.array([held[term] for term in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    def count(batches):
        counts, holders, before = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            contents = batch.column("text").cast(pa.binary())
            for lang, source, content in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), contents):
                found, terms = set(), counts[lang, source]
                before -= len(terms)
                for piece in pieces(content.as_py().translate(FOLDED)):
                    words = piece.split()
                    terms.update(words)
                    found.update(words)
                holders[lang, source].update(found)
                before += len(terms)
                if before > MOST_TERMS:
                    yield from rows(counts, holders)
                    counts, holders, before = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, holders)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, in billionths."""
    above = F.lit(BILLION).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, (total + terms).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def branches(words: Iterable[tuple[str, list[int], int]]) -> Iterator[tuple[int, list[int], int]]:
    """Each node of the tree of ``words`` (language, path, number of words; in order), once it is complete.

    Yields the node's item, the items above it and the number of words that
    pass through it. Only the current path is kept.
    """
    path, passing, current = [], [], None
    for lang, row, times in words:
        shared = 0
        if lang == current:
            while shared < min(len(path), len(row)) and path[shared] == row[shared]:
                shared += 1
        while len(path) > shared:
            item, number = path.pop(), passing.pop()
            if path:
                passing[-1] += number
                yield item, path, number
        path += row[shared:]
        passing += [0] * (len(row) - shared)
        passing[-1] += times
        current = lang
    while path:
        item, number = path.pop(), passing.pop()
        if path:
            passing[-1] += number
            yield item, path, number


def correct_for_both(paths: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (the other source) and ``value``: what words of both sources add.

    ``paths`` has ``lang``, ``path`` (``source``, ``p``, ``rest``) and ``times``.
    """
    import pyarrow as pa

    def compare(batches):
        items, sources = {}, {}

        def words():
            for batch in batches:
                column = batch.column("path")
                flat, ends = column.flatten(), np.concatenate([[0], np.cumsum(column.value_lengths())]).tolist()
                langs = batch.column("lang").to_pylist()
                steps = zip(np.repeat(np.array(langs, object), np.diff(ends)), *(flat.field(name).to_pylist() for name in ("source", "p", "rest")))
                ids = [items.setdefault(step, len(items)) for step in steps]
                for i, (lang, times) in enumerate(zip(langs, batch.column("times").to_pylist())):
                    yield lang, ids[ends[i]:ends[i + 1]], times

        def add_up(nodes, above):
            lower, times, depths = np.array(nodes).T
            upper, lower, times = np.array(above), lower.repeat(depths), times.repeat(depths)
            numbers = np.array([(sources.setdefault(step[:2], len(sources)), *step[2:]) for step in items])
            (a, p, p0), (b, q, q0) = numbers[upper].T, numbers[lower].T
            groups, place = np.unique(a * len(sources) + b, return_inverse=True)
            names = list(sources)
            first, second = [names[g // len(sources)] for g in groups], [names[g % len(sources)] for g in groups]
            for (one, rest), (other, other_rest), left, right in (((p, p0), (q, q0), first, second), ((q, q0), (p, p0), second, first)):
                both = differences(one, other) - differences(one, other_rest) - differences(rest, other) + differences(rest, other_rest)
                values = np.zeros(len(groups), np.int64)
                np.add.at(values, place, both * times)
                yield pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in left], pa.string()), pa.array([s for _, s in left], pa.string()),
                                                  pa.array([s for _, s in right], pa.string()), pa.array(values)], ["lang", "source", "item", "value"])

        nodes, above = [], []
        for item, path, times in branches(words()):
            nodes.append((item, times, len(path)))
            above += path
            if len(above) > MOST_PAIRS:
                yield from add_up(nodes, above)
                nodes, above = [], []
        if nodes:
            yield from add_up(nodes, above)

    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(compare, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Each source's differences from the others of its language, and the words that it has more of than its language.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In
    part ``pair`` the item is another source and the value the summed
    difference of all words. In part ``term`` it is a word whose share in the
    source is above its share in the language; only the ``top_terms`` highest
    are listed. Ranks go by falling value, then item.

    Words are runs of letters and non-ASCII characters; only A-Z are lowered.
    Those in fewer than ``least_docs`` documents of a language are left out of
    it. Null texts, languages and sources count as empty ones; repeated rows
    are documents of their own. A language without words has differences of 0.
    The result has a row for each pair of sources of a language, and a word's
    sources are gathered in one row, so it suits corpora whose sources can be
    listed against each other. Values are exact below a billion words.
    """
    filled = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    summed = count_terms(filled).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = summed.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"),
                                                 F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = materialize(by_term.where(F.col("docs") >= least_docs).select("lang", "term", "in_lang", "counts"), "terms")
    counts = kept.select("lang", "term", "in_lang", F.inline("counts"))

    zero = F.lit(0).cast("long")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(name, zero).alias(name) for name in ("total", "terms", "lang_total")])
    rest = F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms"))).otherwise(1)
    groups = materialize(groups.withColumn("rest", rest), "sources")

    shares = materialize(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "rest", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q")), "shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         difference(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other"))
    facing = groups.join(other, "lang").where("source != item")
    empty = facing.select("lang", "source", "item", (F.col("terms") * difference(F.col("rest"), F.col("other"))).alias("value"))
    alone = shares.groupBy("lang", "source", "p", "rest").agg(F.count(F.lit(1)).alias("times")).join(other, "lang").where("source != item")
    p, r, o = F.col("p"), F.col("rest"), F.col("other")
    having = alone.select("lang", "source", "item", (F.col("times") * (difference(p, o) - difference(r, o))).alias("value"))
    facing_it = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                             (F.col("times") * (difference(o, p) - difference(o, r))).alias("value"))
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "rest"))).alias("path")).where("size(path) > 1")
    both = correct_for_both(paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times")))
    pairs = empty.union(having).union(facing_it).union(both).groupBy("lang", "source", "item").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value"))
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return ranked.union(terms)
