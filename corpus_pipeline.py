"""Prepare raw documents for training: filter, deduplicate, redact PII, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See the operators' docstrings for edge-case handling.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.llm import bpe, jaccard, mixing, pii, quality_rules
from meterproof.llm.batches import resolve_tokenizer_path
from meterproof.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Documents with no words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight. Each document appears at most twice; empty or unneeded ones are dropped."""
    return mixing.plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and hash the decoded text. Null text yields no tokens."""
    return bpe.round_trip(docs, resolve_tokenizer_path(TOKENIZER)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the checkpoint directory.

    Each result is deleted once the next is written, so at most two versions of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        with previous_scratch:
            docs = current_scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs
