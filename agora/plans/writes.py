"""Jobs that write forum tables: load, reset, bulk load and change application.

Every write goes to a new folder, is checked there, and only then becomes part
of the next release of the forum (see ``agora.sources.releases``), so a
rejected batch leaves the previous tables current and readable. Invalid saves
are written to a quarantine folder with their reason.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import changes, enforcement, integrity
from agora.session import work_folder
from agora.sources import schemas as S
from agora.sources.forum import Forum, load_forum, read_changes, table_path
from agora.sources.releases import ForumReleases, PublishBlocked
from agora.sources.sql_script import insert_statements


def _counts(spark: SparkSession, frames: dict[str, DataFrame], name: str) -> DataFrame:
    """(table_name, <name>) with each frame's row count, as one lazy union."""
    parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name)
             for t, df in frames.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def load_forum_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the five tables with their declared schemas and report what was loaded.

    A missing column or a wrong type fails with an error naming the table.
    The typed tables are registered as temporary views under their names for
    later SQL in the same session.
    """
    forum = load_forum(spark, root)
    for name, df in forum.tables().items():
        df.createOrReplaceTempView(name)
    counts = _counts(spark, forum.tables(), "row_count")
    widths = spark.createDataFrame(
        [(t, len(s.fields)) for t, s in S.TABLE_SCHEMAS.items()], "table_name string, column_count int")
    return counts.join(widths, "table_name").select("table_name", "row_count", "column_count")


def open_releases(spark: SparkSession, root: str) -> ForumReleases:
    """Releases in a new folder that start with the forum exported to ``root``."""
    return ForumReleases.of_export(spark, root, work_folder(spark, "forum"))


def reset_tables(releases: ForumReleases) -> DataFrame:
    """Publish five empty tables and count their rows.

    They are emptied together, so no row ever points at one that is gone.
    Running it again succeeds and gives the same result.
    """
    spark = releases.spark
    releases.publish({name: [releases.write(spark.createDataFrame([], S.TABLE_SCHEMAS[name]), name)] for name in S.RESET_ORDER})
    return _counts(spark, releases.forum().tables(), "row_count")


def reset_forum_tables(spark: SparkSession, root: str) -> DataFrame:
    """Empty all five tables of the forum under ``root`` in a new release and read their counts back.

    The stored tables are opened first: a missing one, or one without its
    declared columns and types, fails before anything changes.
    """
    load_forum(spark, root)
    return reset_tables(open_releases(spark, root))


def bulk_load(releases: ForumReleases, source: Forum) -> DataFrame:
    """Load the source tables into empty ones, parents first, exactly as given.

    Entity tables are written sorted by id inside each file, so Parquet
    statistics let later id lookups skip row groups.
    """
    releases.publish({name: [releases.write(source.table(name), name)] for name in S.LOAD_ORDER})
    return _counts(releases.spark, releases.forum().tables(), "rows_loaded")


def bulk_load_forum(spark: SparkSession, root: str) -> DataFrame:
    """Load the forum under ``root`` into new tables and report rows loaded per table."""
    return bulk_load(ForumReleases(spark, work_folder(spark, "forum")), load_forum(spark, root))


def publish_checked(releases: ForumReleases, changed: dict[str, list[str]]) -> Forum:
    """Check the tables that consist of the folders of ``changed``, then release them together.

    Their not-null, primary-key and foreign-key rules run on the written data
    and the report is kept beside it. Not-null or key violations raise
    ``PublishBlocked`` and the current release stays; foreign-key violations
    are only reported (the forum allows dangling references).
    """
    spark = releases.spark
    staged = {name: spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(*folders) for name, folders in changed.items()}
    report = integrity.integrity_report(dataclasses.replace(releases.forum(), **staged), only=list(changed))
    written = spark.read.parquet(releases.write(report, "report"))
    blocking = integrity.publishable(written).collect()
    if blocking:
        raise PublishBlocked(", ".join(f"{r.table_name}: {r.rule} {r.column_name}: {r.violations}" for r in blocking))
    releases.publish(changed)
    return releases.forum()


def stage_changes(releases: ForumReleases, table: str, batch: DataFrame) -> list[str]:
    """Write what ``table`` becomes with a change batch, and its invalid saves apart; return the table's folders.

    An edge table keeps its folders and gets one more with the new rows.
    """
    releases.write(changes.quarantine(batch, table), f"quarantine-{table}")
    if table in S.EDGE_TABLES:
        return [*releases.folders(table), releases.write(changes.new_edges(batch, table), table)]
    return [releases.write(changes.apply_changes(releases.read(table), batch, table), table)]


def apply_table_changes(releases: ForumReleases, table: str, batch: DataFrame) -> DataFrame:
    """Apply a change batch to the current ``table`` and release the result.

    Repeated deliveries count once; invalid saves go to a quarantine folder
    with their reason; the result is checked before it is released.
    """
    return publish_checked(releases, {table: stage_changes(releases, table, batch)}).table(table)


def apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    return apply_table_changes(open_releases(spark, root), "users", read_changes(spark, root, "users"))


def apply_question_changes(spark: SparkSession, root: str) -> DataFrame:
    return apply_table_changes(open_releases(spark, root), "questions", read_changes(spark, root, "questions"))


def apply_reply_changes(spark: SparkSession, root: str) -> DataFrame:
    return apply_table_changes(open_releases(spark, root), "replies", read_changes(spark, root, "replies"))


def update_table(releases: ForumReleases, table: str, batch: DataFrame) -> DataFrame:
    """Apply only the updates of a batch and release the result."""
    result = changes.update_existing(releases.read(table), batch, table)
    return publish_checked(releases, {table: [releases.write(result, table)]}).table(table)


def update_existing_users(spark: SparkSession, root: str) -> DataFrame:
    return update_table(open_releases(spark, root), "users", read_changes(spark, root, "users"))


def update_existing_questions(spark: SparkSession, root: str) -> DataFrame:
    return update_table(open_releases(spark, root), "questions", read_changes(spark, root, "questions"))


def update_existing_replies(spark: SparkSession, root: str) -> DataFrame:
    return update_table(open_releases(spark, root), "replies", read_changes(spark, root, "replies"))


def insert_rows(releases: ForumReleases, table: str, batch: DataFrame) -> DataFrame:
    """Give each valid insert its new id and append the rows to ``table``.

    Only the new rows are written; the table's next release is its present
    folders and theirs. Returns the inserts with their ids and seq.
    """
    added = releases.write(changes.insert_new(releases.read(table), batch, table), table)
    publish_checked(releases, {table: [*releases.folders(table), added]})
    return releases.spark.read.parquet(added)


def insert_new_users(spark: SparkSession, root: str) -> DataFrame:
    return insert_rows(open_releases(spark, root), "users", read_changes(spark, root, "users"))


def insert_new_questions(spark: SparkSession, root: str) -> DataFrame:
    return insert_rows(open_releases(spark, root), "questions", read_changes(spark, root, "questions"))


def insert_new_replies(spark: SparkSession, root: str) -> DataFrame:
    return insert_rows(open_releases(spark, root), "replies", read_changes(spark, root, "replies"))


def refresh(releases: ForumReleases, batches: dict[str, DataFrame]) -> DataFrame:
    """Apply the change batches of all five tables, check the results and release them together.

    Returns a row per table: rows before and after, rows updated and inserted,
    invalid changes and dangling rows. Dangling rows are reported, not removed.
    Until the one release at the end, all five old tables stay current.
    """
    old = releases.forum()
    new = publish_checked(releases, {name: stage_changes(releases, name, batches[name]) for name in S.LOAD_ORDER})
    return changes.refresh_summary(old, new, batches)


def refresh_forum(spark: SparkSession, root: str) -> DataFrame:
    """Bring the whole forum under ``root`` up to date in one new release, and say what changed."""
    return refresh(open_releases(spark, root), {name: read_changes(spark, root, name) for name in S.LOAD_ORDER})


def enforce_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Split the forum under ``root`` into one that keeps every foreign key and the rows set aside for it.

    The kept rows are written as five tables of a forum folder, those set
    aside beside it; the latter are returned.
    """
    folder = work_folder(spark, "enforced")
    kept, aside = enforcement.enforce_foreign_keys(load_forum(spark, root))
    for name, table in kept.tables().items():
        table.write.parquet(table_path(f"{folder}/forum", name))
    aside.write.parquet(f"{folder}/set-aside")
    return spark.read.parquet(f"{folder}/set-aside")


def forum_sql_script(spark: SparkSession, root: str) -> DataFrame:
    """Write the forum under ``root`` as SQL files that fill an empty database with foreign keys switched on.

    Rows that break a foreign key are left out. The files' names sort in the
    order to run them, in one transaction that checks foreign keys at its end.
    """
    folder = work_folder(spark, "sql-script")
    kept, _ = enforcement.enforce_foreign_keys(load_forum(spark, root))
    statements = insert_statements(kept)
    statements.select("statement").write.text(f"{folder}/files")
    statements.write.parquet(f"{folder}/statements")
    return spark.read.parquet(f"{folder}/statements")


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Check all 21 declared rules of the forum under ``root`` and write the report as a table."""
    report = integrity.integrity_report(load_forum(spark, root))
    path = f"{work_folder(spark, 'integrity-report')}/report"
    report.write.parquet(path)
    return spark.read.parquet(path)


LOAD_FORUM_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, CAST({len(sc.fields)} AS INTEGER) AS column_count FROM {t}"
    for t, sc in S.TABLE_SCHEMAS.items())

RESET_FORUM_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS row_count" for t in S.TABLE_SCHEMAS)

BULK_LOAD_FORUM_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_loaded FROM {t}" for t in S.TABLE_SCHEMAS)
