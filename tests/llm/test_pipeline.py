"""Each stage of the corpus pipeline on odd rows made up here: nulls, empty texts, copies, clashing columns, no rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, row int, slot int, label string"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioustrn") for _ in range(pick.randint(2, 8))) for _ in range(words)) + "."


PASSAGE = sentence(1, 70)
ROWS = [(1, PASSAGE + "\n" + sentence(2, 90), "en", "a"), (2, sentence(3, 90) + "\n" + PASSAGE, "en", "b"), (3, sentence(4, 200), None, None),
        (4, sentence(4, 200), "en", "a"), (4, sentence(4, 200), "en", "a"), (5, None, "en", "a"), (6, "", "en", "b"), (7, " \n ", "en", "b"),
        (None, sentence(5, 60), "en", "c"), (8, sentence(6, 5000), "de", "a"), (9, "### $$$ " * 50, "en", "b")]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="agora-corpus-")
    labels = [(i, i % 2) for i in range(1, 10)] + [(3, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_a_stage_takes_odd_rows_and_none(spark, folder, name, stage):
    if name == "token ids" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder")
    docs = spark.createDataFrame([(*row, 1, 2, "x") for row in ROWS], SCHEMA)
    kept = stage(spark, docs, folder)
    got = kept.collect()
    assert stage(spark, docs.limit(0), folder).count() == 0
    if name == "token ids":
        assert len(got) == len(ROWS)
        return
    assert kept.columns == docs.columns and {r.doc_id for r in got} <= {row[0] for row in ROWS}
    texts = {(r.doc_id, r.text) for r in got}
    if name == "line dedup":
        assert (1, ROWS[0][1]) in texts and (2, PASSAGE) not in texts
        assert all(PASSAGE not in (r.text or "") for r in got if r.doc_id == 2) and any(r.doc_id == 2 for r in got)
    if name == "near duplicates":
        assert sum(r.text == sentence(4, 200) for r in got) == 1
        assert {1, 2, 8, 9} <= {r.doc_id for r in got}
    if name == "source mix":
        assert all(r.text.strip() for r in got)
    if name == "quality classifier":
        assert texts <= {(row[0], row[1]) for row in ROWS}
