"""Spark session settings and the shared working folder.

Joins on user and question ids meet hot keys (a few users and questions hold
a large share of the edge rows). Adaptive execution is what handles that:
it re-plans joins whose runtime side is small into broadcast joins (a size
check made on the real data, with a sort-merge join beyond it) and splits
skewed join partitions. ``build_session`` switches those on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "agora",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are planned for.

    Master and shuffle partitions stay as submitted unless given here.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    settings = dict(SCALE_SETTINGS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir``). Only a local session
    with no setting gets a fresh folder of its own; a cluster must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="agora-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/agora/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "round") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Used between the rounds of iterative jobs. It cuts the lineage like a
    reliable checkpoint, and the re-read table carries its real size, so
    the planner's size estimates do not compound from round to round (a
    checkpoint keeps the estimate of the plan it came from, and estimates of
    repeated self-joins grow without bound).
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
