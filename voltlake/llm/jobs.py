"""Corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import byte_bpe, exact_dedup, line_runs, mixing, personal_data, quality_rules, repeated_passages, secret_ledger, simhash_dedup, toxicity
from voltlake.llm.shared import numbered, read_documents
from voltlake.llm.spans import count_kind, only, written
from voltlake.session import new_workspace

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(folder or os.environ["TOKENIZER_DIR"]), VOCABULARY)


def text_rows(docs: DataFrame, *more: str) -> DataFrame:
    """Id, row number and text of every document, as the deduplicating operators take them."""
    rows, row = numbered(docs, "document-rows")
    return rows.select(F.col("doc_id").alias("id"), F.col(row).alias("row_no"), *more, "text")


def spans_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts and a digest of the spans of ``kinds``, beside all spans."""
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(only(F.col("spans"), kinds)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, each distinct text scanned once."""
    versions = read_documents(spark, data_dir).select("doc_id", F.col("text").alias("content"))
    found = secret_ledger.secrets_by_version(versions, new_workspace(spark, "secret-ledger"))
    return spans_report(found, [rule.kind for rule in secret_ledger.RULES])


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document, by strict patterns and by the candidate model."""
    rows = read_documents(spark, data_dir).select("doc_id", F.monotonically_increasing_id().alias("row_no"), "text")
    return spans_report(personal_data.find_personal_data(rows), [rule.kind for rule in personal_data.RULES])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    taken = mixing.words_taken(text_rows(read_documents(spark, data_dir), "source"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what is left."""
    rest = repeated_passages.remove_repeats(text_rows(read_documents(spark, data_dir)))
    return rest.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    groups = exact_dedup.duplicate_groups(text_rows(read_documents(spark, data_dir)))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return byte_bpe.encoding_digests(docs, vocabulary_path())


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near-duplicates that it belongs to."""
    groups = simhash_dedup.near_groups(text_rows(read_documents(spark, data_dir)))
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether it passes the fixed and the adaptive rules."""
    verdicts = quality_rules.quality_verdicts(read_documents(spark, data_dir))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out fifth."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit(toxicity.training_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return toxicity.score_documents(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document are shared with many others, and a digest of the text without them."""
    rest = line_runs.drop_common_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
