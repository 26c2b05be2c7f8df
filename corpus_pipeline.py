"""From raw documents to a deduplicated, mixed and tokenised training corpus.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage to shared storage and reads it again, so that a failure repeats
one stage and not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.byte_bpe import encode_texts
from voltlake.llm.exact_dedup import drop_exact_copies
from voltlake.llm.jobs import vocabulary_path
from voltlake.llm.mixing import apply_mix
from voltlake.llm.quality_rules import keep_good
from voltlake.llm.shared import read_documents, saved
from voltlake.llm.simhash_dedup import drop_near_copies


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or cut back sources to their target weights."""
    return apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every text by its token ids."""
    return encode_texts(docs, vocabulary_path()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("simhash near-dedup", near_copies),
    ("source mixing", mix),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
