"""Document quality by a table of thresholds, compiled into one projection.

``MEASURES`` are counts that one pass over a text gives; ``RULES`` bound
ratios of them. ``apply_rules`` turns any such table into columns, so a
pipeline changes its thresholds without new code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import WHITE_SPACE, bind, words

SYMBOLS = "#*$%&|<>"
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that for it as was with be by on not he his this are or at from but have an they which you were
    der die das und ist von den mit zu im für auf dem ein eine nicht sich des auch als an es bei aus werden sie nach wird
    le la les de des et un une est que dans en du pour qui pas sur par au plus ne se ce avec sont il ou elle
    el los las del y que una por con para es no lo su al como más o pero sus le ya este
""".split()


class Rule(NamedTuple):
    """``least`` <= 100 * ``part`` / ``whole`` <= ``most``; a bound that is None is open. A zero ``whole`` passes."""

    part: str
    whole: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_chars", "n_words", 200, 1500),  # characters in a word: 2 to 15
    Rule("n_symbols", "n_words", None, 30),
    Rule("n_exclamations", "n_words", None, 50),
    Rule("n_stop_words", "n_words", 5, None),
    Rule("n_dup_lines", "n_lines", None, 50),
)


def occurrences(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def words_in_repeats(tokens: Column, window: int = 3) -> Column:
    """How many words lie in a ``window``-word sequence that the text has twice or more, the first one included.

    A sequence is its 64-bit hash, so texts of millions of words are counted right as well.
    """
    starts = F.when(F.size(tokens) < window, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size(tokens) - window))
    hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(tokens, i + j) for j in range(window)]).alias("hash"), i.alias("place")))
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeated = bind(F.sort_array(hashed), lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1))))
    return bind(F.sort_array(repeated["place"]), lambda found: F.aggregate(
        F.transform(found, lambda x, i: F.least(F.coalesce(F.get(found, i + 1) - x, F.lit(window)), F.lit(window))), F.lit(0).cast("long"), lambda a, b: a + b))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules can use, a row per document. A null text has no words and no lines."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blank = F.lit(WHITE_SPACE)
    split = text.select("doc_id", "text", words(F.col("text")).alias("words"),
                        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, blank) != "").alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        words_in_repeats(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS]))).cast("long").alias("n_stop_words"))


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of them in repeats) and ``kept`` (base and every rule passed)."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~base_failed
    for rule in rules:
        if rule.least is not None:
            kept = kept & (100 * F.col(rule.part) >= rule.least * F.col(rule.whole))
        if rule.most is not None:
            kept = kept & (100 * F.col(rule.part) <= rule.most * F.col(rule.whole))
    return measured.withColumns({"base_failed": base_failed, "kept": kept})
