"""Streaming reads of forum tables.

A table is either a single Parquet file ``<root>/<name>.parquet`` or a folder
of Parquet files under that name. A file stream source needs a folder, so a
single-file table is streamed from its parent folder with a file-name
filter; a folder is streamed as is, in the order the files arrived.

Every micro-batch reads the fixed lookups again and saves all parts of the
stream's state, however few rows it has. So the named jobs, which catch up with
a whole table, take files of ``BATCH_BYTES`` together at a time. A number of
files per micro-batch can be given instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.sources import schemas as S
from agora.sources.forum import table_path


BATCH_BYTES = 256 << 20


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the rows of one stored table, with its declared schema.

    Without ``files_per_batch``, micro-batches are cut by size.
    """
    path = table_path(root, name)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def change_stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """The change batch of ``table`` ('users', 'questions' or 'replies') as a stream."""
    return table_stream(spark, root, S.CHANGE_TABLES[table], S.CHANGE_SCHEMAS[table], files_per_batch)
