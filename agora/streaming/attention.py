"""New likes and follows per question and day, with each day's most popular questions marked.

The two change tables are read as streams and counted in one state by the day of
``changed_at``. Each has a watermark of its own and Spark goes by the slower
one, so a save arriving up to 72 hours late counts in its day even if the other
table is far ahead.

Counts only grow, so a day's new top ten lies among its last one and the
questions whose counts just changed. Each micro-batch logs the changed counts,
reads them back and logs the new top ten of the days it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.keys import having_key
from agora.session import work_folder
from agora.sources import schemas as S
from agora.sources.forum import load_forum
from agora.streaming.hourly import LATENESS, read_log
from agora.streaming.sources import change_stream

COUNTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("new_likes", T.LongType()),
    T.StructField("new_follows", T.LongType()),
    T.StructField("batch", T.LongType()),
])
TOP = T.StructType([*COUNTS.fields, T.StructField("day_rank", T.IntegerType())])


def _edges_stream(spark: SparkSession, root: str, files_per_batch: int | None) -> DataFrame:
    """Saves of likes and follows by existing users on existing questions, repeated deliveries dropped."""
    forum = load_forum(spark, root)
    parts = []
    for table in S.EDGE_TABLES:
        saves = change_stream(spark, root, table, files_per_batch).withWatermark("changed_at", LATENESS)
        live = having_key(having_key(saves, "user_id", forum.users), "question_id", forum.questions)
        parts.append(live.select(F.lit(table).alias("table_name"), "seq", "changed_at", "question_id"))
    return parts[0].unionByName(parts[1]).dropDuplicates(["table_name", "seq", "changed_at"])


def latest_top(spark: SparkSession, work: str, upto: int | None = None) -> DataFrame:
    """The last top list logged for each day, optionally before batch ``upto``."""
    top = read_log(spark, f"{work}/top", TOP)
    top = top if upto is None else top.filter(F.col("batch") < upto)
    last = top.groupBy("day").agg(F.max("batch").alias("batch"))
    return top.join(last, ["day", "batch"], "left_semi")


def run_daily_attention(spark: SparkSession, root: str, work: str | None = None, top: int = 10, files_per_batch: int | None = 1) -> str:
    """Count the likes and follows present now; return the folder that holds the counts and rankings.

    Calling it again with the same ``work`` folder resumes where it stopped.
    """
    work = work or work_folder(spark, "stream-attention")
    day = F.window("changed_at", "1 day")
    counts = _edges_stream(spark, root, files_per_batch).groupBy(day.alias("w"), "question_id").agg(
        F.count_if(F.col("table_name") == "question_likes").alias("new_likes"),
        F.count_if(F.col("table_name") == "question_follows").alias("new_follows"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        # Windows start at midnight UTC, whatever the session's time zone.
        date = F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int"))
        changed.select(date.alias("day"), "question_id", "new_likes", "new_follows").write.mode("overwrite").parquet(f"{work}/counts/batch={batch_id}")
        now = read_log(spark, f"{work}/counts", COUNTS).filter(F.col("batch") == batch_id).drop("batch")
        before = latest_top(spark, work, batch_id).select(*now.columns).join(now.select("day").distinct(), "day", "left_semi")
        pool = now.unionByName(before).groupBy("day", "question_id").agg(F.max("new_likes").alias("new_likes"), F.max("new_follows").alias("new_follows"))
        order = Window.partitionBy("day").orderBy(F.desc(F.col("new_likes") + F.col("new_follows")), F.asc("question_id"))
        ranked = pool.withColumn("day_rank", F.row_number().over(order)).filter(F.col("day_rank") <= top)
        ranked.write.mode("overwrite").parquet(f"{work}/top/batch={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return work


def daily_attention(spark: SparkSession, work: str) -> DataFrame:
    """The current counts per day and question; ``day_rank`` is null outside the day's top list."""
    counts = read_log(spark, f"{work}/counts", COUNTS).groupBy("day", "question_id").agg(
        F.max("new_likes").alias("new_likes"), F.max("new_follows").alias("new_follows"))
    return counts.join(latest_top(spark, work).select("day", "question_id", "day_rank"), ["day", "question_id"], "left")


def stream_daily_attention(spark: SparkSession, root: str) -> DataFrame:
    """Likes and follows per question and day, after consuming the two change tables present now."""
    return daily_attention(spark, run_daily_attention(spark, root, files_per_batch=None))


_SAVES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS t, seq, CAST(changed_at AS DATE) AS day, user_id, question_id FROM {S.CHANGE_TABLES[t]}" for t in S.EDGE_TABLES)

STREAM_DAILY_ATTENTION_SQL = f"""
WITH c AS (
  SELECT day, question_id, COUNT(*) FILTER (WHERE t = 'question_likes') AS new_likes, COUNT(*) FILTER (WHERE t = 'question_follows') AS new_follows
  FROM ({_SAVES_SQL}) WHERE user_id IN (SELECT id FROM users) AND question_id IN (SELECT id FROM questions) GROUP BY day, question_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY new_likes + new_follows DESC, question_id) AS n FROM c)
SELECT day, question_id, new_likes, new_follows, CAST(CASE WHEN n <= 10 THEN n END AS INTEGER) AS day_rank FROM r
"""
