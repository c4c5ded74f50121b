"""Streams stopped part-way and resumed give the same final result as one run."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from agora.operators import metrics
from agora.plans import writes
from agora.streaming import changes as change_streams
from agora.streaming import  likes


def split_copy(data_dir: str, parts: dict[str, int]) -> str:
    """A copy of the odd forum whose named tables are folders of files in arrival order."""
    root = tempfile.mkdtemp(prefix="agora-stream-src-")
    for name in os.listdir(f"{data_dir}/odd"):
        table = name.removesuffix(".parquet")
        if table not in parts:
            shutil.copy(f"{data_dir}/odd/{name}", f"{root}/{name}")
    return root


def deliver(data_dir: str, root: str, table: str, parts: int, upto: int) -> None:
    """Write files 0..upto-1 of ``table`` split into ``parts`` arrival-ordered files."""
    data = pq.read_table(f"{data_dir}/odd/{table}.parquet")
    if "received_at" in data.column_names:
        data = data.take(pc.sort_indices(data, [("received_at", "ascending"), ("seq", "ascending")]))
    folder = f"{root}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    for k in range(upto):
        path = f"{folder}/part-{k:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(data.slice(k * step, step), path)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def test_a_release_takes_in_what_a_stream_has_logged(spark, data_dir):
    root = f"{data_dir}/odd"
    releases = writes.open_releases(spark, root)
    work = change_streams.run_change_stream(spark, root, "users")
    writes.publish_checked(releases, {"users": [releases.write(change_streams.current_table(spark, root, work, "users"), "users")]})
    streamed = {r.id for r in releases.read("users").collect()}
    batch = spark.read.parquet(f"{root}/user_changes.parquet").filter("id is null and fname is not null and lname is not null")
    added = {r.id for r in writes.insert_rows(releases, "users", batch).collect()}
    assert added and min(added) == max(streamed) + 1
    assert {r.id for r in releases.forum().users.collect()} == streamed | added


def batches_of(folder: str) -> int:
    return len([name for name in os.listdir(folder) if name.startswith("batch=")])


def test_most_liked_catches_up_with_many_small_files_at_once(spark, data_dir, duck, monkeypatch):
    root, work = split_copy(data_dir, {"question_likes": 6}), tempfile.mkdtemp(prefix="agora-stream-work-")
    deliver(data_dir, root, "question_likes", 6, 6)
    monkeypatch.setattr(likes, "work_folder", lambda *_: work)
    got = likes.stream_most_liked(spark, root)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in duck("odd").execute(metrics.MOST_LIKED_SQL).fetchall()]
    assert batches_of(f"{work}/counts") == 1
