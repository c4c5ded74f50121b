"""Every version that a row has had, and when it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.keys import having_key, one_of_copies
from agora.operators import changes
from agora.operators.changes import invalid, numbered_inserts
from agora.sources import schemas as S


def version_numbers(snapshot: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """(id, version, seq, valid_from, valid_to) of each version, without its text.

    Version 0 is the row of the snapshot or an insert. Each valid update of a
    snapshot row is the next version, in order of ``seq``, even if it repeats the
    values before it. A version ends when the next one was made.
    """
    valid = batch.filter(~invalid(table)).select("seq", "id", "changed_at")
    updates = having_key(valid.filter("id is not null"), "id", snapshot.select("id")).distinct()
    stored = snapshot.select(F.lit(None).cast("bigint").alias("seq"), "id", F.lit(None).cast("timestamp").alias("changed_at"))
    inserts = numbered_inserts(snapshot, batch, table, ["seq"]).join(valid.filter("id is null").select("seq", "changed_at").distinct(), "seq")
    made = stored.unionByName(updates).unionByName(inserts.select("seq", "id", "changed_at"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("seq"))
    return made.select("id", (F.row_number().over(order) - 1).alias("version"), "seq", F.col("changed_at").alias("valid_from"),
                       F.lead("changed_at").over(order).alias("valid_to"))


def row_history(snapshot: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """All versions with their values exactly as given.

    The open versions (null ``valid_to``) are the snapshot after the batch, as
    ``apply_changes`` gives it. Saves that are invalid or name a missing id make
    no version; repeated deliveries make one.
    """
    values = S.value_columns(table)
    numbers = version_numbers(snapshot, batch, table)
    first = numbers.filter("seq is null").join(snapshot.select("id", *values), "id")
    saves = batch.select("seq", *values)
    later = one_of_copies(numbers.filter("seq is not null").join(saves, "seq"), ["seq"])
    columns = ["id", "version", "seq", *values, "valid_from", "valid_to"]
    return first.select(*columns).unionByName(later.select(*columns))


QUESTION_HISTORY_SQL = f"""
WITH saves AS (SELECT DISTINCT * FROM question_changes WHERE title IS NOT NULL AND user_id IS NOT NULL),
versions AS (
  SELECT id, NULL AS seq, title, body, user_id, NULL AS changed_at FROM questions
  UNION ALL SELECT id, seq, title, body, user_id, changed_at FROM saves WHERE id IN (SELECT id FROM questions)
  UNION ALL SELECT i.id, i.seq, i.title, i.body, i.user_id, s.changed_at FROM ({changes.INSERT_NEW_QUESTIONS_SQL}) i JOIN saves s ON s.seq = i.seq)
SELECT id, CAST(ROW_NUMBER() OVER w - 1 AS INTEGER) AS version, seq, title, body, user_id, changed_at AS valid_from,
       LEAD(changed_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""
