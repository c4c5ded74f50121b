"""Data-quality jobs for the declared rules of the forum tables.

Parquet keeps no constraints, so each declared rule (required columns,
primary keys, foreign keys, VARCHAR(255) limits) becomes a job that returns
its violations. Writers run them before publishing a snapshot.

Foreign keys that point at the same parent are checked together: the child
values of all of them are stacked, counted per value (which collapses the
many rows of a busy user or question before any shuffle) and anti-joined
once against the parent's ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.sources import schemas as S
from agora.sources.forum import Forum


def _rules_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """The fixed list of declared rules, as a small DataFrame (its size is the rule count)."""
    return spark.createDataFrame(rows, schema)


def _chosen(only: list[str] | None) -> list[str]:
    return [t for t in S.LOAD_ORDER if only is None or t in only]


def null_counts(forum: Forum, only: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, null_count) for the required columns (of ``only`` tables)."""
    parts = []
    for table in _chosen(only):
        cols = [c for t, c in S.REQUIRED_COLUMNS if t == table]
        df = forum.table(table)
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_count")) for c in cols])).alias("r"))
        parts.append(stacked.select("r.*"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def check_not_null(forum: Forum) -> DataFrame:
    """Nulls in each required column, one row per column, zeros included."""
    return null_counts(forum)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, c in S.REQUIRED_COLUMNS
)


def _id_groups(forum: Forum, only: list[str] | None = None) -> DataFrame:
    parts = [forum.table(t).groupBy("id").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "id", "row_count")
             for t in S.ENTITY_TABLES if t in _chosen(only)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def check_primary_key(forum: Forum) -> DataFrame:
    """Ids that are null or occur in more than one row, with their row counts."""
    groups = _id_groups(forum)
    return groups.filter(F.col("id").isNull() | (F.col("row_count") > 1))


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, COUNT(*) AS row_count FROM {t} GROUP BY id "
    f"HAVING id IS NULL OR COUNT(*) > 1" for t in S.ENTITY_TABLES
)


def orphan_counts(forum: Forum, only: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, parent_table, orphan_rows, orphan_values) per foreign key.

    All eight keys by default; with ``only``, the keys that start in or point at those tables.
    """
    chosen = _chosen(only)
    declared = [fk for fk in S.FOREIGN_KEYS if fk[0] in chosen or fk[2] in chosen]
    found = []
    for parent in ("users", "questions", "replies"):
        keys = [(t, c) for t, c, p in declared if p == parent]
        if not keys:
            continue
        stacked = None
        for table, column in keys:
            part = forum.table(table).filter(F.col(column).isNotNull()).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("value"))
            stacked = part if stacked is None else stacked.unionByName(part)
        per_value = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
        parent_ids = forum.table(parent).select(F.col("id").alias("_pid"))
        orphans = per_value.join(parent_ids, per_value["value"] == parent_ids["_pid"], "left_anti")
        found.append(orphans.groupBy("table_name", "column_name").agg(
            F.sum("_rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")))
    spark = forum.users.sparkSession
    rules = _rules_frame(spark, declared, "table_name string, column_name string, parent_table string")
    if not found:
        return rules.select("*", F.lit(0).cast("bigint").alias("orphan_rows"),
                            F.lit(0).cast("bigint").alias("orphan_values"))
    totals = found[0]
    for part in found[1:]:
        totals = totals.unionByName(part)
    joined = rules.join(totals, ["table_name", "column_name"], "left")
    return joined.select(
        "table_name", "column_name", "parent_table",
        F.coalesce(F.col("orphan_rows").cast("bigint"), F.lit(0).cast("bigint")).alias("orphan_rows"),
        F.coalesce(F.col("orphan_values").cast("bigint"), F.lit(0).cast("bigint")).alias("orphan_values"),
    )


def check_foreign_keys(forum: Forum) -> DataFrame:
    """Rows and distinct values of each foreign key that point at no parent row."""
    return orphan_counts(forum)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS parent_table, "
    f"COUNT(*) AS orphan_rows, COUNT(DISTINCT x.{c}) AS orphan_values FROM {t} x "
    f"WHERE x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for t, c, p in S.FOREIGN_KEYS
)


def integrity_report(forum: Forum, only: list[str] | None = None) -> DataFrame:
    """Violation counts of the declared rules: all 21 (10 not-null, 3 primary-key,
    8 foreign-key) by default, or those of the ``only`` tables."""
    not_null = null_counts(forum, only).select(
        F.lit("not_null").alias("rule"), "table_name", "column_name", F.col("null_count").alias("violations"))
    result = not_null
    keyed = [t for t in S.ENTITY_TABLES if t in _chosen(only)]
    if keyed:
        groups = _id_groups(forum, only).filter(F.col("id").isNull() | (F.col("row_count") > 1))
        pk_totals = groups.groupBy("table_name").agg(F.sum("row_count").alias("_v"))
        spark = forum.users.sparkSession
        pk_rules = _rules_frame(spark, [(t,) for t in keyed], "table_name string")
        primary = pk_rules.join(pk_totals, "table_name", "left").select(
            F.lit("primary_key").alias("rule"), "table_name", F.lit("id").alias("column_name"),
            F.coalesce(F.col("_v").cast("bigint"), F.lit(0).cast("bigint")).alias("violations"))
        result = result.unionByName(primary)
    foreign = orphan_counts(forum, only).select(
        F.lit("foreign_key").alias("rule"), "table_name", "column_name", F.col("orphan_rows").alias("violations"))
    return result.unionByName(foreign)


INTEGRITY_REPORT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'not_null' AS rule, '{t}' AS table_name, '{c}' AS column_name, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}" for t, c in S.REQUIRED_COLUMNS)
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'primary_key', '{t}', 'id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
        f"(SELECT id, COUNT(*) AS n FROM {t} GROUP BY id HAVING id IS NULL OR COUNT(*) > 1)"
        for t in S.ENTITY_TABLES)
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'foreign_key', '{t}', '{c}', COUNT(*) FROM {t} x WHERE x.{c} IS NOT NULL "
        f"AND x.{c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)" for t, c, p in S.FOREIGN_KEYS)
)


def publishable(report: DataFrame) -> DataFrame:
    """The rules of a report that block publishing: not-null and key violations."""
    return report.filter(F.col("rule").isin("not_null", "primary_key") & (F.col("violations") > 0))


def varchar_length_violations(forum: Forum) -> DataFrame:
    """Names and titles longer than 255 characters (Unicode code points, as stored)."""
    parts = []
    for table, column in S.VARCHAR_COLUMNS:
        df = forum.table(table)
        length = F.char_length(F.col(column))
        parts.append(df.filter(length > S.VARCHAR_LIMIT).select(
            F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"),
            length.cast(T.IntegerType()).alias("length")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


VARCHAR_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
    f"FROM {t} WHERE length({c}) > 255" for t, c in S.VARCHAR_COLUMNS
)
