"""Column expressions on text that several operations share. Words are runs without ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
GAPS = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def trimmed(text: Column) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The text's words in order; none for a null or blank text."""
    return bind(trimmed(text), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, GAPS)))


def word_count(text: Column) -> Column:
    return F.when(trimmed(text) == "", F.lit(0)).otherwise(F.size(F.split(trimmed(text), GAPS))).cast("long")


def halving_steps(length: Column) -> Column:
    """Descending powers of two up to ``length``: the steps of a binary search."""
    return F.filter(F.array(*[F.lit(1 << i) for i in range(30, -1, -1)]), lambda step: step <= length)


def count_below(ascending: Column, value: Column, steps: Column | None = None) -> Column:
    """How many elements of a sorted array are less than ``value``. Pass ``halving_steps`` once for many searches."""
    steps = halving_steps(F.size(ascending)) if steps is None else steps
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ascending, at + step - 1) < value, at + step).otherwise(at))
