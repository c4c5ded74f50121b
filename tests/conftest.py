"""Shared fixtures: one local Spark session, forums built from rows, and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from agora.session import build_session
from agora.sources import schemas as S
from agora.sources.forum import Forum

FORUM_TABLES = list(S.TABLE_SCHEMAS)
CHANGE_TABLES = list(S.CHANGE_TABLES.values())


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agora-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def make_forum(spark, users=(), questions=(), replies=(), follows=(), likes=()) -> Forum:
    """A forum from plain tuples in declared column order."""
    rows = {"users": users, "questions": questions, "replies": replies,
            "question_follows": follows, "question_likes": likes}
    return Forum(**{t: spark.createDataFrame(list(r), S.TABLE_SCHEMAS[t]) for t, r in rows.items()})


def seed_forum(spark, extra_users=(), extra_questions=(), extra_replies=(), extra_follows=(), extra_likes=()):
    """A forum about knives, made up for the tests.

    Ada asks twice and one of her questions stays silent, Bo likes a question
    twice, Cy never asks. Some rows name users 8 and 9, question 99 or reply
    40, which don't exist. Reply 5 answers a reply on another question.
    """
    users = [(1, "Ada", "Ames"), (2, "Bo", "Birch"), (3, "Cy", "Cole"), *extra_users]
    questions = [(10, "Sharp knives", "How often?", 1), (11, "Dull knives", None, 1),
                 (12, "Wet stones", "Which grit?", 2), (13, "Lost owner", "Whose?", 8), *extra_questions]
    replies = [(1, 10, None, 2, "weekly"), (2, 10, 1, 1, "thanks"), (3, 10, 2, 3, "or monthly"),
               (4, 12, None, 1, "1000"), (5, 12, 3, 2, "see there"), (6, 99, None, 3, "lost"), (7, 12, 40, 9, "gone"),
               *extra_replies]
    follows = [(3, 10), (3, 10), (3, 12), (1, 12), (2, 99), *extra_follows]
    likes = [(2, 10), (2, 10), (3, 10), (1, 10), (3, 12), (9, 12), (2, 13), *extra_likes]
    return make_forum(spark, users, questions, replies, follows, likes)


def rows(df, *cols):
    """Sorted tuples of the chosen columns (all columns by default)."""
    picked = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in picked.collect())


@pytest.fixture(scope="session")
def duck(data_dir):
    """A function returning a DuckDB connection with the tables of one scale as views."""
    cache = {}

    def connect(scale: str):
        if scale not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in FORUM_TABLES + CHANGE_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{t}.parquet')")
            cache[scale] = con
        return cache[scale]

    return connect
