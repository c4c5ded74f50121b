"""Saves per table and hour of making, from the three change streams.

The three change tables are read as one stream. Event time is
``changed_at``; the watermark trails the latest ``changed_at`` seen by 72
hours, so a save arriving up to 72 hours after it was made still lands in
its hour. Repeated deliveries are dropped with streaming deduplication on
(table, seq, changed_at); including the event time lets the state of old
seqs expire with the watermark.

Hourly counts are logged as they change, under the id of their micro-batch. An
hour is final once it ended more than 72 hours before the latest ``changed_at``
of each table, so a table that is delivered late keeps all hours open. That limit
only moves forward: each batch records the hours that it has passed since the
batch before, so every final hour is recorded once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.session import work_folder
from agora.sources import schemas as S
from agora.streaming.sources import change_stream

LATENESS = "72 hours"
LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("num_changes", T.LongType()),
    T.StructField("latest_change", T.TimestampType()),
    T.StructField("batch", T.LongType()),
])
LATEST_SCHEMA = T.StructType([LOG_SCHEMA[name] for name in ("table_name", "latest_change", "batch")])
FINAL_SCHEMA = T.StructType([LOG_SCHEMA[name] for name in ("table_name", "hour_start", "num_changes", "batch")])


def _saves_stream(spark: SparkSession, root: str, files_per_batch: int | None) -> DataFrame:
    """The saves of all tables. Each has a watermark of its own, so a table that arrives
    faster than the others doesn't make their changes late."""
    parts = [change_stream(spark, root, t, files_per_batch).select(F.lit(t).alias("table_name"), "seq", "changed_at")
             .withWatermark("changed_at", LATENESS) for t in S.ENTITY_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows logged under ``path``; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def record_final_hours(spark: SparkSession, work: str, batch_id: int) -> None:
    """Write the hours that became final with batch ``batch_id``, and how far each table has come."""
    seen = read_log(spark, f"{work}/latest", LATEST_SCHEMA).filter(F.col("batch") == batch_id - 1)
    log = read_log(spark, f"{work}/counts", LOG_SCHEMA)
    now = log.filter(F.col("batch") == batch_id).select("table_name", "latest_change")
    latest = seen.select("table_name", "latest_change").unionByName(now).groupBy("table_name").agg(F.max("latest_change").alias("latest_change"))
    before = {r.table_name: r.latest_change for r in seen.collect()}  # a row per table
    after = {r.table_name: r.latest_change for r in latest.collect()}
    spark.createDataFrame(list(after.items()), "table_name string, latest_change timestamp").write.mode("overwrite").parquet(
        f"{work}/latest/batch={batch_id}")
    if len(after) < len(S.ENTITY_TABLES):
        return
    ended = F.col("hour_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}")
    passed = log.filter((F.col("batch") <= batch_id) & (ended < F.lit(min(after.values()))))
    if len(before) == len(after):
        passed = passed.filter(ended >= F.lit(min(before.values())))
    passed.groupBy("table_name", "hour_start").agg(F.max("num_changes").alias("num_changes")).write.mode("overwrite").parquet(
        f"{work}/final/batch={batch_id}")


def run_hourly_counts(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = 1) -> str:
    """Count the saves present now; return the folder that holds the counts and the final hours."""
    work = work or work_folder(spark, "stream-hourly")
    saves = _saves_stream(spark, root, files_per_batch).dropDuplicates(["table_name", "seq", "changed_at"])
    counts = saves.groupBy("table_name", F.window("changed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("num_changes"), F.max("changed_at").alias("latest_change"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        changed.select("table_name", F.col("w.start").alias("hour_start"), "num_changes", "latest_change").write \
            .mode("overwrite").parquet(f"{work}/counts/batch={batch_id}")
        record_final_hours(spark, work, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return work


def hourly_counts(spark: SparkSession, work: str) -> DataFrame:
    """The latest count of every hour with saves, final or not."""
    return read_log(spark, f"{work}/counts", LOG_SCHEMA).groupBy("table_name", "hour_start").agg(F.max("num_changes").alias("num_changes"))


def final_hours(spark: SparkSession, work: str) -> DataFrame:
    """The hours that no save can reach any more, each recorded once."""
    return read_log(spark, f"{work}/final", FINAL_SCHEMA).drop("batch")


def stream_changes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Saves per table and hour of making, after consuming the three change tables present now."""
    return hourly_counts(spark, run_hourly_counts(spark, root, files_per_batch=None))


STREAM_CHANGES_PER_HOUR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(date_trunc('hour', changed_at) AS TIMESTAMP) AS hour_start, "
    f"COUNT(DISTINCT seq) AS num_changes FROM {S.CHANGE_TABLES[t]} GROUP BY 2" for t in S.ENTITY_TABLES)
