"""Change batches, snapshot publishing, loading and resetting."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from agora.operators import changes
from agora.plans import writes
from agora.sources import schemas as S
from agora.sources.forum import SchemaMismatch, load_forum
from agora.sources.releases import ForumReleases, PublishBlocked
from tests.conftest import rows, seed_forum

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def user_batch(spark, saves):
    """Saves as (seq, id, fname, lname, minutes after T0 made, minutes after T0 received)."""
    data = [(s, i, f, ln, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=r))
            for s, i, f, ln, m, r in saves]
    return spark.createDataFrame(data, S.CHANGE_SCHEMAS["users"])


@pytest.fixture(scope="module")
def batch(spark):
    # Made-up saves: two updates of user 1 (the later seq arrives first),
    # an update to a missing user, a repeated insert delivery, an invalid
    # insert and an update of the id the first insert will receive.
    return user_batch(spark, [
        (20, 1, "Ada", "Later", 5, 6),
        (10, 1, "Ada", "Earlier", 1, 600),
        (11, 99, "No", "Body", 2, 3),
        (30, None, "New", "One", 3, 4),
        (30, None, "New", "One", 3, 4),
        (25, None, "Zed", "Two", 1, 2),
        (40, None, None, "Broken", 7, 8),
        (50, 4, "Not", "Applied", 9, 10),
        (60, 2, "  Bo ", "BIRCH", 9, 10),
    ])


def test_apply_changes(spark, batch):
    users = seed_forum(spark).users
    result = {r.id: (r.fname, r.lname) for r in changes.apply_changes(users, batch, "users").collect()}
    assert result == {1: ("Ada", "Later"), 2: ("  Bo ", "BIRCH"), 3: ("Cy", "Cole"),
                      4: ("Zed", "Two"), 5: ("New", "One")}


def test_inserts_are_dense_in_seq_order_whatever_the_partitioning(spark, batch):
    users = seed_forum(spark).users
    expected = rows(changes.insert_new(users, batch, "users"))
    assert expected == [(4, 25, "Zed", "Two"), (5, 30, "New", "One")]
    for parts in (1, 3, 7):
        assert rows(changes.insert_new(users, batch.repartition(parts), "users")) == expected


def test_many_inserts_numbered_across_partitions(spark):
    n = 5000
    saves = spark.range(n).select((F.lit(n) * 3 - F.col("id") * 3).alias("seq"), F.lit(None).cast("bigint").alias("id"),
                                  F.lit("f").alias("fname"), F.lit("l").alias("lname"),
                                  F.lit(T0).alias("changed_at"), F.lit(T0).alias("received_at")).repartition(9)
    users = seed_forum(spark).users
    got = changes.insert_new(users, saves, "users").select("id", "seq").collect()
    by_seq = sorted((r.seq, r.id) for r in got)
    assert [i for _, i in by_seq] == list(range(4, 4 + n))


def test_classify(spark, batch):
    users = seed_forum(spark).users
    got = {r.seq: r.action for r in changes.classify(users, batch, "users").collect()}
    assert got == {20: "update", 10: "superseded", 11: "unknown_id", 30: "insert", 25: "insert",
                   40: "invalid", 50: "unknown_id", 60: "update"}


def test_quarantine_reason(spark, batch):
    bad = changes.quarantine(batch, "users").collect()
    assert [(r.seq, r.reason) for r in bad] == [(40, "null fname")]


def test_snapshot_diff(spark, batch):
    users = seed_forum(spark).users
    got = rows(changes.snapshot_diff(users, batch, "users"))
    assert got == [(1, "updated", "Ada", "Ames", "Ada", "Later"), (2, "updated", "Bo", "Birch", "  Bo ", "BIRCH"),
                   (4, "inserted", None, None, "Zed", "Two"), (5, "inserted", None, None, "New", "One")]


def test_update_to_null_body_and_parent(spark):
    forum = seed_forum(spark)
    batch = spark.createDataFrame(
        [(1, 5, 3, None, 3, None, T0, T0)], S.CHANGE_SCHEMAS["replies"])
    updated = {r.id: r for r in changes.update_existing(forum.replies, batch, "replies").collect()}
    assert updated[5].parent_id is None and updated[5].body is None


def test_latest_change_keeps_invalid_last_save(spark):
    batch = user_batch(spark, [(1, 7, "A", "B", 0, 1), (2, 7, None, "C", 0, 1), (3, None, "I", "J", 0, 1)])
    got = [(r.id, r.seq, r.fname) for r in changes.latest_change_per_id(batch, "users").collect()]
    assert got == [(7, 2, None)]


def test_late_and_hourly(spark):
    batches = {
        "users": user_batch(spark, [(1, None, "a", "b", 0, 361), (1, None, "a", "b", 0, 361), (2, 1, "a", "b", 0, 360)]),
        "questions": spark.createDataFrame([], S.CHANGE_SCHEMAS["questions"]),
        "replies": spark.createDataFrame([], S.CHANGE_SCHEMAS["replies"]),
    }
    late = rows(changes.late_changes(batches))
    assert late == [("users", 1, None, 361 * 60.0)]
    hourly = rows(changes.changes_per_hour(batches))
    assert hourly == [("users", dt.datetime(2026, 3, 2, 18, 0), 2, 1, 1)]


def new_releases(spark):
    return ForumReleases(spark, tempfile.mkdtemp(prefix="agora-releases-"))


def test_releases_keep_previous_tables_and_block_bad_ones(spark):
    releases = new_releases(spark)
    forum = seed_forum(spark)
    writes.bulk_load(releases, forum)
    bad = forum.users.unionByName(spark.createDataFrame([(1, "Dup", "Row")], S.USERS))
    with pytest.raises(PublishBlocked, match="users: primary_key id: 2"):
        writes.publish_checked(releases, {"users": [releases.write(bad, "users")]})
    before = releases.latest
    assert releases.read("users").count() == 3
    writes.apply_table_changes(releases, "users", user_batch(spark, [(1, None, "N", "M", 0, 1)]))
    reopened = ForumReleases.open(spark, releases.folder)
    assert reopened.read("users").count() == 4
    assert reopened.read("users", before).count() == 3


def test_an_insert_writes_only_its_own_rows(spark):
    releases = new_releases(spark)
    writes.bulk_load(releases, seed_forum(spark))
    before = releases.folders("users")
    writes.insert_rows(releases, "users", user_batch(spark, [(9, None, "N", "M", 0, 1), (9, None, "N", "M", 0, 1)]))
    assert releases.folders("users")[:-1] == before
    assert [tuple(r) for r in spark.read.parquet(releases.folders("users")[-1]).collect()] == [(4, 9, "N", "M")]


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reset_is_repeatable_and_next_insert_gets_one(spark):
    releases = new_releases(spark)
    writes.bulk_load(releases, seed_forum(spark))
    first = rows(writes.reset_tables(releases))
    second = rows(writes.reset_tables(releases))
    assert first == second == [(t, 0) for t in sorted(S.TABLE_SCHEMAS)]
    inserted = writes.insert_rows(releases, "users", user_batch(spark, [(5, None, "A", "B", 0, 1)]))
    assert [r.id for r in inserted.collect()] == [1]


def test_bulk_load_round_trip(spark, data_dir):
    source = load_forum(spark, f"{data_dir}/odd")
    releases = new_releases(spark)
    loaded = dict(writes.bulk_load(releases, source).collect())
    for table in S.TABLE_SCHEMAS:
        assert loaded[table] == source.table(table).count()
        back = releases.read(table)
        assert back.exceptAll(source.table(table)).count() == 0
        assert source.table(table).exceptAll(back).count() == 0


def edge_batch(spark, pairs):
    return spark.createDataFrame([(seq, u, q, T0, T0) for seq, u, q in pairs], S.CHANGE_SCHEMAS["question_likes"])


def test_refresh_releases_all_tables_or_none(spark, batch):
    releases = new_releases(spark)
    writes.bulk_load(releases, seed_forum(spark))
    batches = {
        "users": batch,
        "questions": spark.createDataFrame([(1, 10, "Sharper", None, 2, T0, T0), (2, None, "New", None, 77, T0, T0),
                                            (3, None, None, "x", 1, T0, T0)], S.CHANGE_SCHEMAS["questions"]),
        "replies": spark.createDataFrame([], S.CHANGE_SCHEMAS["replies"]),
        "question_follows": edge_batch(spark, [(1, 1, 10), (1, 1, 10), (2, 1, 10), (3, None, 10)]),
        "question_likes": edge_batch(spark, [(1, 55, 10), (2, 4, 14)]),
    }
    got = {r.table_name: tuple(r)[1:] for r in writes.refresh(releases, batches).collect()}
    # before, updated, inserted, after, invalid, dangling
    assert got == {"users": (3, 2, 2, 5, 1, 0), "questions": (4, 1, 1, 5, 1, 2), "replies": (7, 0, 0, 7, 0, 2),
                   "question_follows": (5, 0, 2, 7, 1, 1), "question_likes": (7, 0, 2, 9, 0, 2)}
    assert releases.latest == 2
    before = {name: rows(releases.read(name).na.fill("").na.fill(-1)) for name in S.TABLE_SCHEMAS}
    damaged = releases.write(spark.createDataFrame([(1, 10, None, None, 1, "twice")] * 2, "x int, id long, parent_id long, question_id long, user_id long, body string").drop("x"), "replies")
    with pytest.raises(PublishBlocked):
        writes.publish_checked(releases, {**{t: releases.folders(t, 1) for t in S.TABLE_SCHEMAS}, "replies": [damaged]})
    reopened = ForumReleases.open(spark, releases.folder)
    assert reopened.latest == 2
    assert before == {name: rows(reopened.read(name).na.fill("").na.fill(-1)) for name in S.TABLE_SCHEMAS}


@pytest.mark.parametrize("damage, table", [
    (lambda df: df.withColumn("user_id", F.col("user_id").cast("string")), "questions"),
    (lambda df: df.drop("parent_id"), "replies"),
])
def test_load_rejects_a_wrong_type_or_missing_column(spark, data_dir, damage, table):
    folder = tempfile.mkdtemp(prefix="agora-bad-")
    for name in S.TABLE_SCHEMAS:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == table:
            df = damage(df)
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match=table):
        writes.load_forum_tables(spark, folder)


def test_load_ignores_extra_columns(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="agora-extra-")
    for name in S.TABLE_SCHEMAS:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "users":
            df = df.withColumn("nickname", F.lit("x"))
        df.write.parquet(f"{folder}/{name}.parquet")
    assert load_forum(spark, folder).users.columns == ["id", "fname", "lname"]


def test_load_reports_counts(spark, data_dir):
    got = {r.table_name: (r.row_count, r.column_count)
           for r in writes.load_forum_tables(spark, f"{data_dir}/odd").collect()}
    assert got["users"][1] == 3 and got["replies"][1] == 5 and got["question_likes"][1] == 2
    assert got["question_follows"][0] == spark.read.parquet(f"{data_dir}/odd/question_follows.parquet").count()


def test_hours_and_days_are_utc_in_any_session_zone(spark):
    batches = {
        "users": user_batch(spark, [(1, None, "a", "b", 0, 40)]),
        "questions": spark.createDataFrame([(2, 9, "t", None, 1, T0, T0)], S.CHANGE_SCHEMAS["questions"]),
        "replies": spark.createDataFrame([], S.CHANGE_SCHEMAS["replies"]),
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hours = sorted((r.table_name, r.num_changes) for r in changes.changes_per_hour(batches).collect())
        starts = [r.hour_start for r in changes.changes_per_hour(batches).select(
            F.date_format("hour_start", "mm").alias("hour_start")).collect()]
        days = [str(r.day) for r in changes.question_saves_by_day(batches).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [("questions", 1), ("users", 1)]
    assert starts == ["30", "30"]  # 12:00 UTC shown at 17:30 in a +05:30 zone
    assert days == ["2026-03-02"]
