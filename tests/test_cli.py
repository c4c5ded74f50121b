"""The command-line runner."""

from __future__ import annotations

import tempfile

import pytest

from agora.__main__ import find_job, job_names, main


def test_every_job_is_found_and_helpers_are_not():
    names = job_names()
    assert "most_liked" in names and "stream_most_liked" in names and "thread_tree_export" in names
    assert find_job("open_releases") is None and find_job("run_like_counts") is None


def test_runs_a_job_into_a_folder(spark, data_dir):
    out = tempfile.mkdtemp(prefix="agora-cli-") + "/most_liked"
    assert main(["most_liked", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_parameters_reach_the_job(spark, data_dir, capsys):
    assert main(["question_page", f"{data_dir}/sf0.001", "--set", "ids=[3]"]) == 0
    assert main(["where_sql_users", f"{data_dir}/sf0.001", "--set", "predicate=id = 1"]) == 0
    assert "question" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["most_liked", f"{data_dir}/sf0.001", "--set", "size=3"])
