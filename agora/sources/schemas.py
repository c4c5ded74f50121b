"""Declared schemas and constraints of the forum tables.

The forum database declares five tables. Parquet does not enforce keys or
NOT NULL, so the declarations live here and drive the loaders and the
integrity jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
TIMESTAMP = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", LONG), ("fname", STRING), ("lname", STRING))
QUESTIONS = _schema(("id", LONG), ("title", STRING), ("body", STRING), ("user_id", LONG))
REPLIES = _schema(
    ("id", LONG), ("question_id", LONG), ("parent_id", LONG), ("user_id", LONG), ("body", STRING)
)
QUESTION_FOLLOWS = _schema(("user_id", LONG), ("question_id", LONG))
QUESTION_LIKES = _schema(("user_id", LONG), ("question_id", LONG))

# Snapshot tables in load order: parents before children.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "replies": REPLIES,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
}
LOAD_ORDER = list(TABLE_SCHEMAS)
# Children before parents, for emptying tables.
RESET_ORDER = ["question_follows", "question_likes", "replies", "questions", "users"]

ENTITY_TABLES = ["users", "questions", "replies"]
EDGE_TABLES = ["question_follows", "question_likes"]

# The declared NOT NULL columns, other than the primary keys.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("users", "fname"),
    ("users", "lname"),
    ("questions", "title"),
    ("questions", "user_id"),
    ("replies", "question_id"),
    ("replies", "user_id"),
    ("question_follows", "user_id"),
    ("question_follows", "question_id"),
    ("question_likes", "user_id"),
    ("question_likes", "question_id"),
]

# (table, column, parent table); every foreign key refers to the parent's id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("questions", "user_id", "users"),
    ("replies", "user_id", "users"),
    ("replies", "question_id", "questions"),
    ("replies", "parent_id", "replies"),
    ("question_follows", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("question_likes", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
]

# Columns declared VARCHAR(255).
VARCHAR_LIMIT = 255
VARCHAR_COLUMNS: list[tuple[str, str]] = [
    ("users", "fname"),
    ("users", "lname"),
    ("questions", "title"),
]

# Change batches: one row per save, in arrival order. A null id inserts.
_CHANGE_TAIL = (("changed_at", TIMESTAMP), ("received_at", TIMESTAMP))
CHANGE_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("seq", LONG), ("id", LONG), ("fname", STRING), ("lname", STRING), *_CHANGE_TAIL),
    "questions": _schema(
        ("seq", LONG), ("id", LONG), ("title", STRING), ("body", STRING), ("user_id", LONG),
        *_CHANGE_TAIL,
    ),
    "replies": _schema(
        ("seq", LONG), ("id", LONG), ("question_id", LONG), ("parent_id", LONG),
        ("user_id", LONG), ("body", STRING), *_CHANGE_TAIL,
    ),
    # Edges have no id: each save adds one.
    "question_follows": _schema(("seq", LONG), ("user_id", LONG), ("question_id", LONG), *_CHANGE_TAIL),
    "question_likes": _schema(("seq", LONG), ("user_id", LONG), ("question_id", LONG), *_CHANGE_TAIL),
}
CHANGE_TABLES = {
    "users": "user_changes", "questions": "question_changes", "replies": "reply_changes",
    "question_follows": "follow_changes", "question_likes": "like_changes",
}

# Columns a save must carry to be valid, per target table.
CHANGE_REQUIRED: dict[str, list[str]] = {
    "users": ["fname", "lname"],
    "questions": ["title", "user_id"],
    "replies": ["question_id", "user_id"],
    "question_follows": ["user_id", "question_id"],
    "question_likes": ["user_id", "question_id"],
}


def value_columns(table: str) -> list[str]:
    """The non-key columns of an entity table, in declared order."""
    return [f.name for f in TABLE_SCHEMAS[table].fields if f.name != "id"]
