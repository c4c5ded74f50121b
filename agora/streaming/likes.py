"""Like counts and the most-liked ranking, kept current while likes stream in.

Like rows stream in; users and questions are fixed lookups joined to the
stream with semi-joins. Running counts live in the stream's state store,
which its checkpoint saves, so a restart resumes without counting a row
twice. Each micro-batch emits only the counts that changed (update mode),
and the sink appends them to a log tagged by micro-batch id; the current
count of a question is its largest logged count, since counts only grow.
Every ``COMPACT_EVERY`` batches the counts so far are folded into one table,
so readers aggregate the folded table and the log after it.

The ranking needs no full re-sort: counts only grow, so the new top ten
lies among the previous top ten and the questions whose counts just
changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.keys import having_key
from agora.operators.metrics import first_rows
from agora.session import work_folder
from agora.sources import schemas as S
from agora.sources.forum import load_forum
from agora.streaming.sources import table_stream

COUNT_SCHEMA = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("num_likes", T.LongType())])
TOP_COLUMNS = ["id", "title", "body", "user_id", "num_likes"]


def _read_log(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Rows of a batch-tagged log (folders ``batch=<id>``), optionally below batch ``upto``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise
    return df if upto is None else df.filter(F.col("batch") < upto)


def _counted_like_stream(spark: SparkSession, root: str, files_per_batch: int | None) -> DataFrame:
    """Running like counts of existing users on existing questions, as a streaming aggregate."""
    forum = load_forum(spark, root)
    likes = table_stream(spark, root, "question_likes", S.QUESTION_LIKES, files_per_batch)
    live = having_key(having_key(likes, "user_id", forum.users), "question_id", forum.questions)
    return live.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))


COMPACT_EVERY = 16


def current_counts(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """Current count per question: the latest folded table plus the log written after it."""
    folded = _read_log(spark, f"{path}/folded", COUNT_SCHEMA, upto)
    last = folded.agg(F.max("batch")).collect()[0][0]
    log = _read_log(spark, f"{path}/counts", COUNT_SCHEMA, upto)
    if last is not None:
        log = log.filter(F.col("batch") > last).unionByName(folded.filter(F.col("batch") == last))
    return log.groupBy("question_id").agg(F.max("num_likes").alias("num_likes"))


def run_like_counts(spark: SparkSession, root: str, work: str | None = None, top: int | None = None,
                    files_per_batch: int | None = 1) -> str:
    """Consume the like rows present now; log changed counts (and the top ``top``)."""
    work = work or work_folder(spark, "stream-likes")
    questions = load_forum(spark, root).questions

    def sink(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/counts/batch={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            current_counts(spark, work, batch_id + 1).write.mode("overwrite").parquet(
                f"{work}/folded/batch={batch_id}")
        if top is None:
            return
        logged = _read_log(spark, f"{work}/top", T.StructType(
            [T.StructField(c, questions.schema[c].dataType if c != "num_likes" else T.LongType())
             for c in TOP_COLUMNS]))
        prior = logged.filter(F.col("batch") < batch_id)
        last = prior.agg(F.max("batch")).collect()[0][0]
        before = prior.filter(F.col("batch") == last).select(F.col("id").alias("question_id"), "num_likes")
        # Read back, because another use of ``changed`` would run the counting again.
        now = spark.read.schema(COUNT_SCHEMA).parquet(f"{work}/counts/batch={batch_id}")
        pool = now.unionByName(before).groupBy("question_id").agg(F.max("num_likes").alias("num_likes"))
        best = first_rows(pool.orderBy(F.desc("num_likes"), F.asc("question_id")), top)
        q = questions.select(*[F.col(c).alias(f"_q_{c}") for c in ["id", "title", "body", "user_id"]])
        ranked = best.join(q, best["question_id"] == q["_q_id"], "inner").select(
            *[F.col(f"_q_{c}").alias(c) for c in ["id", "title", "body", "user_id"]], "num_likes")
        ranked.write.mode("overwrite").parquet(f"{work}/top/batch={batch_id}")

    query = (_counted_like_stream(spark, root, files_per_batch).writeStream
             .outputMode("update")
             .foreachBatch(sink)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return work


def stream_num_likes(spark: SparkSession, root: str) -> DataFrame:
    """Like counts per question after consuming the like rows present now."""
    return current_counts(spark, run_like_counts(spark, root, files_per_batch=None))


def current_top(spark: SparkSession, work: str, questions: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField(c, questions.schema[c].dataType if c != "num_likes" else T.LongType())
                           for c in TOP_COLUMNS])
    logged = _read_log(spark, f"{work}/top", schema)
    last = logged.agg(F.max("batch").alias("_last"))
    return logged.join(last, logged["batch"] == last["_last"], "left_semi").select(*TOP_COLUMNS).orderBy(
        F.desc("num_likes"), F.asc("id"))


def stream_most_liked(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most-liked questions after consuming the like rows present now."""
    work = run_like_counts(spark, root, top=n, files_per_batch=None)
    return current_top(spark, work, load_forum(spark, root).questions)
