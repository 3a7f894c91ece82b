"""Predefined queries that run the corpus operators on a directory of tables stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.folders import Folder, Scratch
from meterproof.llm import (
    bpe,
    jaccard,
    language,
    licences,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
)
from meterproof.llm.batches import resolve_tokenizer_path
from meterproof.llm.main_text import extract_main_text
from meterproof.llm.neighbours import TreeIndex

# Assigned round-robin to the sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table, repartitioning it across all cores if it is small and has fewer files than cores."""
    location = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and location.size() <= _SMALL_TABLE_BYTES:
        return df.repartition(parallelism, df.columns[0])
    return df


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for every row whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return TreeIndex(embeddings).search(embeddings.filter(F.col("vec_id") % 50 == 0))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind in recogniser order, then by start."""

    def format_kind(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return F.concat_ws(
        ",", *(format_kind(recogniser.kind) for recogniser in pii.RECOGNISERS)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest of the spans of the base kinds."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(recogniser.kind)
            for recogniser in pii.RECOGNISERS
            if recogniser.base
        ),
        F.sha2(_format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using ``source`` as the host, and report whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    checked_docs = Scratch(spark).keep(quality_rules.check_rules(docs).drop("text"))
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return quality_rules.add_verdicts(checked_docs).select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "host_rejected",
        broken_rules,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    groups = jaccard.find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, strictest licence family and all detected licence names."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))
    licence_names = F.array_join(F.sort_array("licences.licence"), ",").alias(
        "licences"
    )
    return scanned.select(
        "doc_id", "licence", "dice", "strictest_family", licence_names
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = quality_classifier.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document with a model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    vocabulary_path = resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out), vocabulary_path)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to 150% of the corpus in at most two epochs, and report what each document gives."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()
