"""Reading the forum tables with their declared schemas.

A forum is a folder with one Parquet dataset per table, named
``<table>.parquet``. Each table is read with its declared columns and types;
a file that lacks a declared column or stores it with another type is
rejected with an error naming the table. Extra stored columns are never read,
so the Parquet scan reads only what the caller's query needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.sources import schemas as S


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


@dataclass(frozen=True)
class Forum:
    """The five snapshot tables of one forum, as typed DataFrames."""

    users: DataFrame
    questions: DataFrame
    replies: DataFrame
    question_follows: DataFrame
    question_likes: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in S.LOAD_ORDER}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"table {name}: declared column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is stored as "
                f"{have[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, name: str, declared: T.StructType) -> DataFrame:
    """Read one stored table, validated against its declared schema."""
    raw = spark.read.parquet(path)
    check_schema(name, raw.schema, declared)
    return raw.select(*declared.names)


def load_forum(spark: SparkSession, root: str) -> Forum:
    """Read the five snapshot tables under ``root`` with their declared schemas."""
    frames = {
        name: read_table(spark, table_path(root, name), name, schema)
        for name, schema in S.TABLE_SCHEMAS.items()
    }
    return Forum(**frames)


def read_changes(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the change batch of one of the five tables."""
    name = S.CHANGE_TABLES[table]
    return read_table(spark, table_path(root, name), name, S.CHANGE_SCHEMAS[table])


def empty_forum(spark: SparkSession) -> Forum:
    """A forum with no rows and the declared schemas."""
    return Forum(**{n: spark.createDataFrame([], s) for n, s in S.TABLE_SCHEMAS.items()})
