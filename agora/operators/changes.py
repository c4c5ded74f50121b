"""Change batches: what each save does and the snapshot it produces.

A change batch holds one row per save from the application. ``seq`` orders
the saves; rows sharing a ``seq`` are repeated deliveries of one save. A
null ``id`` inserts a row (the database assigns the next id); an ``id``
overwrites every other column of that row, nulls included; an unknown id
changes nothing. A save missing a required column is invalid and changes
nothing.

The last valid save per id is found by its number, an aggregate with a
map-side step, so an id saved many times is reduced before the shuffle; only
then is the save's text joined. New ids are dense and follow ``seq`` order (see
``number_in_order``), whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import any_null, having_key, latest_per_key, number_in_order, one_of_copies
from agora.sources import schemas as S
from agora.sources.forum import Forum

LATE_AFTER_SECONDS = 6 * 60 * 60


def distinct_saves(changes: DataFrame) -> DataFrame:
    """One row per save: repeated deliveries share a seq and are identical."""
    return changes.dropDuplicates(["seq"])


def invalid(table: str):
    """True for a save that misses a required column of ``table``."""
    return any_null(S.CHANGE_REQUIRED[table])


def invalid_reason(table: str):
    """Why a save is invalid, e.g. 'null fname, lname'; null for a valid save."""
    required = S.CHANGE_REQUIRED[table]
    names = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.when(invalid(table), F.concat(F.lit("null "), names))


def quarantine(changes: DataFrame, table: str) -> DataFrame:
    """The invalid saves of a batch, each with its reason."""
    return distinct_saves(changes.filter(invalid(table))).withColumn("reason", invalid_reason(table))


def latest_valid_updates(changes: DataFrame, table: str) -> DataFrame:
    """Per id, the valid update with the highest seq: (id, seq, value columns)."""
    valid = changes.filter(F.col("id").isNotNull() & ~invalid(table))
    return latest_per_key(valid.select("id", "seq", *S.value_columns(table)), "id", "seq")


def update_existing(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """The snapshot with each row replaced by its last valid update, exactly as given.

    Whole rows are replaced, so an update that sets a nullable column to
    null does so. Ids absent from the snapshot add nothing.
    """
    values = S.value_columns(table)
    latest = latest_valid_updates(changes, table).select(
        F.col("id").alias("_u_id"), *[F.col(c).alias(f"_u_{c}") for c in values])
    joined = snapshot.join(latest, snapshot["id"] == latest["_u_id"], "left")
    hit = F.col("_u_id").isNotNull()
    return joined.select("id", *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in values])


def numbered_inserts(snapshot: DataFrame, changes: DataFrame, table: str, order: list[str]) -> DataFrame:
    """(id, seq) of each valid insert: ids M+1, M+2, ... by ``order`` (M = largest id, 0 if none)."""
    inserts = changes.filter(F.col("id").isNull() & ~invalid(table)).select(*order).distinct()
    largest = snapshot.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    return number_in_order(inserts, order).select((largest + F.col("position")).cast("bigint").alias("id"), "seq")


def insert_new(snapshot: DataFrame, changes: DataFrame, table: str, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Valid inserts with their new ids, numbered by ``order``, which must hold ``seq``."""
    values = S.value_columns(table)
    numbers = numbered_inserts(snapshot, changes, table, list(order))
    inserts = changes.filter(F.col("id").isNull() & ~invalid(table)).select("seq", *values)
    return one_of_copies(numbers.join(inserts, "seq"), ["seq"]).select("id", "seq", *values)


def apply_changes(snapshot: DataFrame, changes: DataFrame, table: str, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The snapshot after a change batch: updated rows plus valid inserts, numbered by ``order``.

    Updates apply only to rows of the original snapshot, never to rows the
    same batch inserts.
    """
    inserted = insert_new(snapshot, changes, table, order).select("id", *S.value_columns(table))
    return update_existing(snapshot, changes, table).unionByName(inserted)


def new_edges(changes: DataFrame, table: str) -> DataFrame:
    """One row for each valid save of a follow or like batch; the same pair may be saved again."""
    return changes.filter(~invalid(table)).select("seq", "user_id", "question_id").distinct().drop("seq")


def dangling_rows(forum: Forum, table: str) -> DataFrame:
    """Rows of ``table``, keys only, with a reference that names no row of ``forum``. A null reference names none and is fine."""
    keys = [(column, parent) for name, column, parent in S.FOREIGN_KEYS if name == table]
    rows = forum.table(table).select(*[column for column, _ in keys])
    broken = F.lit(False)
    for column, parent in keys:
        ids = forum.table(parent).select(F.col("id").alias(f"_{column}"))
        rows = rows.join(ids, rows[column] == ids[f"_{column}"], "left")
        broken = broken | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    return rows.filter(broken).select(*[column for column, _ in keys])


SUMMARY = ["rows_before", "rows_updated", "rows_inserted", "rows_after", "invalid_changes", "dangling_rows"]


def refresh_summary(old: Forum, new: Forum, batches: dict[str, DataFrame]) -> DataFrame:
    """What applying ``batches`` to ``old`` has done: a row per table of ``new``."""
    counts = []
    for table, batch in batches.items():
        has_ids = table in S.ENTITY_TABLES
        saves = batch.select("seq", (F.col("id") if has_ids else F.lit(None).cast("bigint")).alias("id"), invalid(table).alias("bad")).distinct()
        updated = saves.filter("not bad and id is not null").select("id")
        found = {
            "rows_before": old.table(table),
            "rows_updated": having_key(old.table(table).select("id"), "id", updated) if has_ids else None,
            "rows_inserted": saves.filter("not bad and id is null"),
            "rows_after": new.table(table),
            "invalid_changes": saves.filter("bad"),
            "dangling_rows": dangling_rows(new, table) if table != "users" else None,
        }
        counts += [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.lit(name).alias("measure"), "n")
                   for name, rows in found.items() if rows is not None]
    stacked = counts[0]
    for part in counts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("table_name").agg(*[F.sum(F.when(F.col("measure") == name, F.col("n")).otherwise(0)).alias(name) for name in SUMMARY])


def classify(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """(table_name, seq, id, action) for each distinct save of one batch.

    action is, in this order: invalid, insert, unknown_id, superseded
    (a valid save of the same id has a higher seq) or update.
    """
    saves = distinct_saves(changes).select("seq", "id", invalid(table).alias("_bad"))
    latest = (saves.filter(F.col("id").isNotNull() & ~F.col("_bad"))
              .groupBy(F.col("id").alias("_lid")).agg(F.max("seq").alias("_last")))
    known = snapshot.select(F.col("id").alias("_kid"), F.lit(True).alias("_known"))
    joined = (saves.join(latest, saves["id"] == latest["_lid"], "left")
                   .join(known, saves["id"] == known["_kid"], "left"))
    action = (F.when(F.col("_bad"), "invalid")
              .when(F.col("id").isNull(), "insert")
              .when(F.col("_known").isNull(), "unknown_id")
              .when(F.col("seq") < F.col("_last"), "superseded")
              .otherwise("update"))
    return joined.select(F.lit(table).alias("table_name"), "seq", "id", action.alias("action"))


def classify_changes(forum: Forum, batches: dict[str, DataFrame]) -> DataFrame:
    """What each distinct save of the users, questions and replies batches does."""
    parts = [classify(forum.table(t), batches[t], t) for t in S.ENTITY_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def snapshot_diff(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Rows a batch inserts or really changes: (id, status, old_<col>..., new_<col>...).

    Only updated ids are compared, so the untouched bulk of the snapshot is
    never compared column by column. Comparison is exact.
    """
    values = S.value_columns(table)
    latest = latest_valid_updates(changes, table)
    old = snapshot.select("id", *[F.col(c).alias(f"old_{c}") for c in values])
    touched = latest.join(old, "id", "inner")
    differs = None
    for c in values:
        d = ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
        differs = d if differs is None else differs | d
    updated = touched.filter(differs).select(
        "id", F.lit("updated").alias("status"), *[f"old_{c}" for c in values],
        *[F.col(c).alias(f"new_{c}") for c in values])
    inserted = insert_new(snapshot, changes, table).select(
        "id", F.lit("inserted").alias("status"), *[F.lit(None).cast(snapshot.schema[c].dataType).alias(f"old_{c}")
                                                   for c in values],
        *[F.col(c).alias(f"new_{c}") for c in values])
    return updated.unionByName(inserted)


def latest_change_per_id(changes: DataFrame, table: str) -> DataFrame:
    """Per non-null id, its save with the highest seq, valid or not, as stored."""
    ordered = ["id", "seq", *[c for c in S.CHANGE_SCHEMAS[table].names if c not in ("id", "seq")]]
    return latest_per_key(changes.filter(F.col("id").isNotNull()).select(*ordered), "id", "seq")


def _all_saves(batches: dict[str, DataFrame]) -> DataFrame:
    """Distinct saves of the three batches as (table_name, seq, id, changed_at, received_at)."""
    parts = [distinct_saves(batches[t]).select(
        F.lit(t).alias("table_name"), "seq", "id", "changed_at", "received_at") for t in S.ENTITY_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def utc_hour(column: str):
    """The timestamp truncated to its hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)


def _lag_micros():
    return F.unix_micros("received_at") - F.unix_micros("changed_at")


def late_changes(batches: dict[str, DataFrame], after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Saves that arrived more than ``after_seconds`` after they were made, with the lag."""
    saves = _all_saves(batches)
    late = saves.filter(_lag_micros() > F.lit(after_seconds * 1_000_000))
    return late.select("table_name", "seq", "id", (_lag_micros() / F.lit(1e6)).alias("lag_seconds"))


def changes_per_hour(batches: dict[str, DataFrame], after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Saves received per table and arrival hour, with inserts and late arrivals."""
    saves = _all_saves(batches)
    hour = utc_hour("received_at").alias("hour_start")
    return saves.groupBy("table_name", hour).agg(
        F.count(F.lit(1)).alias("num_changes"),
        F.count_if(F.col("id").isNull()).alias("num_inserts"),
        F.count_if(_lag_micros() > F.lit(after_seconds * 1_000_000)).alias("num_late"),
    )


def question_saves_by_day(batches: dict[str, DataFrame]) -> DataFrame:
    """Per question and day of making: saves of the question and saves of replies on it.

    Days are UTC days. Question saves are the distinct saves of the question batch naming the
    question's id (updates; an insert has no id yet); reply saves are the
    distinct saves of the reply batch whose question_id is the question.
    Valid and invalid saves alike, so the counts show load, not effect.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int")).alias("day")
    questions = (distinct_saves(batches["questions"]).filter(F.col("id").isNotNull())
                 .select(F.col("id").alias("question_id"), day, one.alias("question_saves"), zero.alias("reply_saves")))
    replies = (distinct_saves(batches["replies"]).filter(F.col("question_id").isNotNull())
               .select("question_id", day, zero.alias("question_saves"), one.alias("reply_saves")))
    return questions.unionByName(replies).groupBy("question_id", "day").agg(
        F.sum("question_saves").alias("question_saves"), F.sum("reply_saves").alias("reply_saves"))


QUESTION_SAVES_BY_DAY_SQL = """
SELECT question_id, day, CAST(SUM(qs) AS BIGINT) AS question_saves, CAST(SUM(rs) AS BIGINT) AS reply_saves FROM (
  SELECT id AS question_id, CAST(changed_at AS DATE) AS day, 1 AS qs, 0 AS rs
  FROM (SELECT DISTINCT * FROM question_changes) WHERE id IS NOT NULL
  UNION ALL
  SELECT question_id, CAST(changed_at AS DATE) AS day, 0, 1
  FROM (SELECT DISTINCT * FROM reply_changes) WHERE question_id IS NOT NULL)
GROUP BY 1, 2
"""


def _valid_sql(table: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in S.CHANGE_REQUIRED[table])


def _distinct_sql(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {S.CHANGE_TABLES[table]})"


def _values_sql(table: str, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in S.value_columns(table))


def insert_new_sql(table: str, order: str = "seq") -> str:
    return f"""
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY {order}) AS BIGINT) AS id,
       seq, {_values_sql(table)}
FROM {_distinct_sql(table)} WHERE id IS NULL AND {_valid_sql(table)}
"""


def update_existing_sql(table: str) -> str:
    values = S.value_columns(table)
    sets = ", ".join(f"CASE WHEN u.seq IS NULL THEN s.{c} ELSE u.{c} END AS {c}" for c in values)
    return f"""
WITH v AS (SELECT * FROM {_distinct_sql(table)} WHERE id IS NOT NULL AND {_valid_sql(table)}),
u AS (SELECT * FROM v WHERE seq = (SELECT MAX(seq) FROM v v2 WHERE v2.id = v.id))
SELECT s.id, {sets} FROM {table} s LEFT JOIN u ON u.id = s.id
"""


def apply_changes_sql(table: str, order: str = "seq") -> str:
    return f"""
SELECT * FROM ({update_existing_sql(table)})
UNION ALL
SELECT id, {_values_sql(table)} FROM ({insert_new_sql(table, order)})
"""


INSERT_NEW_USERS_SQL = insert_new_sql("users")
INSERT_NEW_QUESTIONS_SQL = insert_new_sql("questions")
INSERT_NEW_REPLIES_SQL = insert_new_sql("replies")
UPDATE_EXISTING_USERS_SQL = update_existing_sql("users")
UPDATE_EXISTING_QUESTIONS_SQL = update_existing_sql("questions")
UPDATE_EXISTING_REPLIES_SQL = update_existing_sql("replies")
APPLY_USER_CHANGES_SQL = apply_changes_sql("users")
APPLY_QUESTION_CHANGES_SQL = apply_changes_sql("questions")
APPLY_REPLY_CHANGES_SQL = apply_changes_sql("replies")
# Applied as a stream, inserts are numbered in arrival order.
STREAM_USER_CHANGES_SQL = apply_changes_sql("users", "received_at, seq")
STREAM_QUESTION_CHANGES_SQL = apply_changes_sql("questions", "received_at, seq")
STREAM_REPLY_CHANGES_SQL = apply_changes_sql("replies", "received_at, seq")


def _classify_sql(table: str) -> str:
    d = _distinct_sql(table)
    bad = " OR ".join(f"c.{c} IS NULL" for c in S.CHANGE_REQUIRED[table])
    valid = " AND ".join(f"v.{c} IS NOT NULL" for c in S.CHANGE_REQUIRED[table])
    return f"""
SELECT '{table}' AS table_name, c.seq, c.id,
  CASE WHEN {bad} THEN 'invalid'
       WHEN c.id IS NULL THEN 'insert'
       WHEN c.id NOT IN (SELECT id FROM {table}) THEN 'unknown_id'
       WHEN c.seq < (SELECT MAX(v.seq) FROM {d} v WHERE v.id = c.id AND {valid}) THEN 'superseded'
       ELSE 'update' END AS action
FROM {d} c
"""


CLASSIFY_CHANGES_SQL = " UNION ALL ".join(_classify_sql(t) for t in S.ENTITY_TABLES)

SNAPSHOT_DIFF_USERS_SQL = f"""
WITH n AS ({APPLY_USER_CHANGES_SQL})
SELECT n.id, CASE WHEN o.id IS NULL THEN 'inserted' ELSE 'updated' END AS status,
       o.fname AS old_fname, o.lname AS old_lname, n.fname AS new_fname, n.lname AS new_lname
FROM n LEFT JOIN users o ON o.id = n.id
WHERE o.id IS NULL OR o.fname IS DISTINCT FROM n.fname OR o.lname IS DISTINCT FROM n.lname
"""

LATEST_CHANGE_PER_ID_SQL = """
SELECT DISTINCT c.id, c.seq, c.fname, c.lname, c.changed_at, c.received_at
FROM user_changes c
WHERE c.id IS NOT NULL AND c.seq = (SELECT MAX(seq) FROM user_changes x WHERE x.id = c.id)
"""

def _refresh_sql(table: str) -> str:
    saves, valid = _distinct_sql(table), _valid_sql(table)
    after = apply_changes_sql(table) if table in S.ENTITY_TABLES else (
        f"SELECT user_id, question_id FROM {table} UNION ALL SELECT user_id, question_id FROM {saves} WHERE {valid}")
    updated = f"(SELECT COUNT(*) FROM {table} WHERE id IN (SELECT id FROM {saves} WHERE {valid}))" if table in S.ENTITY_TABLES else "0"
    inserted = f"(SELECT COUNT(*) FROM {saves} WHERE {'id IS NULL AND ' if table in S.ENTITY_TABLES else ''}{valid})"
    broken = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT id FROM new_{p}))" for t, c, p in S.FOREIGN_KEYS if t == table)
    return f"""
SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_before, CAST({updated} AS BIGINT) AS rows_updated,
       {inserted} AS rows_inserted, COUNT(*) AS rows_after, (SELECT COUNT(*) FROM {saves} WHERE NOT ({valid})) AS invalid_changes,
       COUNT(*) FILTER (WHERE {broken or 'FALSE'}) AS dangling_rows
FROM ({after})
"""


REFRESH_FORUM_SQL = ("WITH " + ", ".join(f"new_{t} AS ({apply_changes_sql(t)})" for t in S.ENTITY_TABLES)
                     + " UNION ALL ".join(_refresh_sql(t) for t in S.LOAD_ORDER))

_SAVES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, seq, id, changed_at, received_at FROM {S.CHANGE_TABLES[t]}"
    for t in S.ENTITY_TABLES)

LATE_CHANGES_SQL = f"""
SELECT table_name, seq, id, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS lag_seconds
FROM ({_SAVES_SQL}) WHERE epoch_us(received_at) - epoch_us(changed_at) > 21600000000
"""

CHANGES_PER_HOUR_SQL = f"""
SELECT table_name, CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS hour_start, COUNT(*) AS num_changes,
       COUNT(*) FILTER (WHERE id IS NULL) AS num_inserts,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 21600000000) AS num_late
FROM ({_SAVES_SQL}) GROUP BY 1, 2
"""
