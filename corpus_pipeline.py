"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``docs``; the last returns token ids. ``folder`` holds
``documents.parquet`` and ``labels.parquet``. Between stages the documents are
written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.llm import byte_pairs, jaccard_join, line_dedup, mixing, quality_classifier
from agora.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts.

    A null text is judged as an empty one. Repeated rows are judged alike, and stay or go together.
    """
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without passages that an earlier document has; a document of which nothing is left goes.

    Null and empty texts have no passages and stay. Of repeated rows, the first keeps its text.
    """
    cleaned = line_dedup.drop_repeated_chunks(docs)
    return cleaned.where("n_removed = 0 or trim(text) != ''").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word sequences.

    Null and blank texts are in no group and stay. Of repeated rows, one stays.
    """
    return jaccard_join.keep_one_per_group(docs, jaccard_join.group_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights.

    Null and blank texts have no words to give and go. Repeated rows are documents of their own.
    A null source is a source like any other.
    """
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level token ids of each document; the ranks lie in the folder that ``TOKENIZER_DIR`` names.

    A null text counts as empty and gets no ids. Every row stays.
    """
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
