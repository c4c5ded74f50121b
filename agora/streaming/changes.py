"""Change batches applied continuously as they arrive.

The change table is read as a stream and its saves go to a log of Parquet
files, valid ones apart from invalid ones with their reason. Spark's file sink
and the stream's checkpoint record which batches are done, so a restart resumes
where it stopped and each save is in the log exactly as often as it was
delivered.

The table's current rows are its snapshot with the log applied: saves of one
``seq`` count once, the highest ``seq`` per id wins whenever it arrived, and
inserts get their ids in arrival order. They follow from the log alone, so they
are current after every batch and don't depend on where the stream was stopped.
A later release of the forum can take them in, and a new log then starts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.operators import changes
from agora.session import work_folder
from agora.sources import schemas as S
from agora.sources.forum import read_table, table_path
from agora.streaming.sources import change_stream

ARRIVAL = ("received_at", "seq")


def run_change_stream(spark: SparkSession, root: str, table: str, work: str | None = None, files_per_batch: int = 1) -> str:
    """Log everything that the change table of ``table`` holds now; return the folder of the log.

    Every file present is processed in micro-batches, then the query stops.
    Calling it again with the same ``work`` folder resumes from its checkpoint.
    """
    work = work or work_folder(spark, f"stream-{table}")
    saves = change_stream(spark, root, table, files_per_batch).withColumns(
        {"reason": changes.invalid_reason(table), "valid": ~changes.invalid(table)})
    query = (saves.writeStream.format("parquet").partitionBy("valid")
             .option("path", f"{work}/saves").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return work


def logged_saves(spark: SparkSession, work: str, table: str) -> DataFrame:
    """The saves logged so far; ``valid`` is false for those in quarantine, and ``reason`` says why."""
    schema = T.StructType([*S.CHANGE_SCHEMAS[table].fields, T.StructField("reason", T.StringType()), T.StructField("valid", T.BooleanType())])
    return spark.read.schema(schema).parquet(f"{work}/saves")


def current_table(spark: SparkSession, root: str, work: str, table: str) -> DataFrame:
    """The rows of ``table`` as they are after all logged saves."""
    snapshot = read_table(spark, table_path(root, table), table, S.TABLE_SCHEMAS[table])
    return changes.apply_changes(snapshot, logged_saves(spark, work, table).filter("valid"), table, ARRIVAL)


def stream_user_changes(spark: SparkSession, root: str) -> DataFrame:
    return current_table(spark, root, run_change_stream(spark, root, "users"), "users")


def stream_question_changes(spark: SparkSession, root: str) -> DataFrame:
    return current_table(spark, root, run_change_stream(spark, root, "questions"), "questions")


def stream_reply_changes(spark: SparkSession, root: str) -> DataFrame:
    return current_table(spark, root, run_change_stream(spark, root, "replies"), "replies")
