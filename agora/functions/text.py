"""Text helpers used where exact string comparison is not what a job wants."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=1)
def _name_key_udf():
    # Built inside a function so the Python workers receive the code itself
    # and need no import of this package.
    def fold_all(values):
        import unicodedata

        def fold(s):
            if s is None:
                return None
            return unicodedata.normalize("NFC", s.strip()).lower()

        return values.map(fold)

    return F.pandas_udf(fold_all, T.StringType())


def name_key(column: Column | str) -> Column:
    """A name with surrounding white space removed, in composed Unicode form (NFC)
    and lower-cased by full Unicode rules.

    Spark has no built-in Unicode normalization, so this one step runs as an
    Arrow-batched pandas function; grouping and counting stay in Spark.
    """
    return _name_key_udf()(F.col(column) if isinstance(column, str) else column)


def _make_fold():
    def fold(text):
        import unicodedata

        return text and unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())

    return fold


# A text without differences of case and of composed or decomposed characters.
fold = _make_fold()


@lru_cache(maxsize=1)
def _fold_udf():
    # As above, the code itself is sent to the workers.
    fold_one = _make_fold()

    def fold_all(values):
        return values.map(fold_one)

    return F.pandas_udf(fold_all, T.StringType())


def folded(text: Column) -> Column:
    """``fold`` as a column. ASCII text is lowered in the JVM; only other text passes through Python."""
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(_fold_udf()(F.when(~plain, text)))
