"""One function per named job on a folder of tables, each taking ``(spark, folder)``.

Jobs that need vocabulary files look for them in ``tokenizers``, a folder that
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (byte_pairs, fingerprints, jaccard_join, line_dedup, mixing, pseudonyms, quality_classifier,
                       quality_rules, sharding, source_audit, token_counts, token_records, vector_codes)
from agora.session import materialize


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each document costs a model with a 32k sentencepiece vocabulary and a 4096-token window."""
    return token_counts.count_tokens(read_documents(spark, folder), vocabulary("piece_bpe_32k.model", tokenizers))


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to, to compare encoders and corpora."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def token_record_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as binary token records with an index, read the files back and report each record's place and checksum."""
    index = token_records.write_token_records(read_documents(spark, folder), vocabulary("word_bpe_49k.json", tokenizers), end_id=1)
    records = token_records.read_token_records(index.repartition("file").sortWithinPartitions("file", "offset"))
    return records.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without passages that an earlier document already has."""
    return line_dedup.drop_repeated_chunks(read_documents(spark, folder)).select("doc_id", "text", "n_removed")


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The corpus with personal data replaced by pseudonyms.

    ``key`` defaults to the environment variable ``PSEUDONYM_KEY``. Without
    either, a random key is drawn, and only this run's pseudonyms agree.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymize(read_documents(spark, folder), key).select("doc_id", "text", "n_replaced")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What each document measures and whether it passes the quality rules."""
    judged = quality_rules.apply_rules(quality_rules.measure(read_documents(spark, folder)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, by target weights 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_documents(spark, folder))
    return mix.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("n_words").alias("taken")).drop("row")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness, to see how far edits move them."""
    return fingerprints.compare_with_edits(read_documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences, directly or through others."""
    return jaccard_join.group_near_duplicates(read_documents(spark, folder), n=4, percent=85)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labelled ones."""
    scored = quality_classifier.score_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, and how much precision the vectors of each label lose to it."""
    codes, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = vector_codes.with_label_errors(materialize(codes, "vector-codes"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_audit.audit_sources(read_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A training shard for every document: shards hold equally many bytes, and equal texts lie together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                                F.xxhash64(text).alias("link"))
    dealt = sharding.deal_to_shards(materialize(docs, "document-sizes"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
