"""Releases of a forum: which Parquet folders make up its tables, release by release.

Every write goes to a new folder. It becomes part of the forum when a release
that names it is added to one small table, ``releases``, in a single append. So
several tables change together or not at all, a write that fails or is rejected
leaves the current release as it was, and earlier releases stay readable. A
table may consist of several folders: inserted rows are a folder of their own,
and the rest isn't written again. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources import schemas as S
from agora.sources.forum import Forum, table_path

RELEASES = "release long, table_name string, folders array<string>"


class PublishBlocked(RuntimeError):
    """A new release failed a blocking check and was not published."""


class ForumReleases:
    """The releases kept under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.tables: dict[int, dict[str, list[str]]] = {}

    @classmethod
    def of_export(cls, spark: SparkSession, root: str, folder: str) -> ForumReleases:
        """Releases that start with the tables exported to ``root``, read where they are.

        Later exports must go to folders of their own, or the first release changes with them.
        """
        releases = cls(spark, folder)
        releases.publish({name: [table_path(root, name)] for name in S.LOAD_ORDER})
        return releases

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ForumReleases:
        """The releases that an earlier run has kept under ``folder``."""
        releases = cls(spark, folder)
        for release, name, folders in spark.read.schema(RELEASES).parquet(f"{releases.folder}/releases").collect():  # five rows each
            releases.tables.setdefault(release, {})[name] = folders
        return releases

    @property
    def latest(self) -> int:
        """The number of the current release, 0 before the first."""
        return max(self.tables, default=0)

    def folders(self, name: str, release: int | None = None) -> list[str]:
        return self.tables[release or self.latest][name]

    def read(self, name: str, release: int | None = None) -> DataFrame:
        return self.spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(*self.folders(name, release))

    def forum(self, release: int | None = None) -> Forum:
        return Forum(**{name: self.read(name, release) for name in S.LOAD_ORDER})

    def write(self, df: DataFrame, purpose: str) -> str:
        """Write ``df`` to a new folder, which belongs to no release yet, and return its path."""
        path = f"{self.folder}/{purpose}-{uuid.uuid4().hex}"
        (df.sortWithinPartitions("id") if "id" in df.columns else df).write.parquet(path)
        return path

    def publish(self, changed: dict[str, list[str]]) -> int:
        """Make a new release: the tables of ``changed`` consist of these folders, all others stay as they are."""
        tables = {**self.tables.get(self.latest, {}), **changed}
        release = self.latest + 1
        rows = self.spark.createDataFrame([(release, name, folders) for name, folders in tables.items()], RELEASES)
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/releases")
        self.tables[release] = tables
        return release
