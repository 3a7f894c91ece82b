"""Rule-based quality checks for documents, and rejection of hosts with high failure rates.

The raw failure rate is unreliable for a host with few documents, so a beta prior is fitted to the rates of
all hosts and each host is evaluated by its posterior mean (empirical Bayes shrinkage).
Only the DataFrame API is used, and rule metrics are computed within each row, so words are never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.llm.columns import (
    WORD_PATTERN,
    let,
    extract_matches,
    coalesce_text,
    with_struct_fields,
)
from meterproof.operators.skew import join_lookup

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = [
    "too_short",
    "repeated_phrases",
    "many_symbols",
    "repeated_lines",
    "odd_word_length",
]
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW = 3
# Minimum and maximum prior strength, in pseudo-documents, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts. Percentages are relative to the document's words or lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, equivalent to ``strength`` documents that fail at the rate ``mean``."""

    mean: float
    strength: float


def extract_domain(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if the URL is null or malformed."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array entries whose key occurs more than once."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_adjacent_duplicate)

    return let(F.sort_array(entries), filter_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are sorted as longs, with the hash in the high bits and the position in the low bits. Only those
    with equal hashes are then compared as text, which keeps the count exact despite collisions.
    """

    def pack_trigram(word: Column, position: Column) -> Column:
        trigram_hash = F.hash(
            word, *(F.get(words, position + offset) for offset in range(1, _WINDOW))
        )
        return F.shiftleft(trigram_hash.cast("long"), 32) + position

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, position + 1, _WINDOW)).alias("text"),
            position.alias("at"),
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - _WINDOW + 1, F.lit(0)))
    candidates = _find_duplicate_entries(
        F.transform(start_words, pack_trigram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda trigram: F.sequence(trigram["at"], trigram["at"] + _WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _rule_violations(thresholds: QualityThresholds) -> dict[str, Column]:
    """Map each of the ``RULES`` to a predicate that is true when a document's counts violate it."""
    n_words, min_length, max_length = F.col("n_words"), *thresholds.mean_word_length
    return {
        "too_short": n_words < thresholds.min_words,
        "repeated_phrases": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "many_symbols": 100 * F.col("n_symbols")
        > thresholds.max_symbol_percent * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines")
        > thresholds.max_dup_line_percent * F.col("n_lines"),
        "odd_word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }


def check_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``n_lines``, the violated rule names as ``broken_rules`` and two failure flags.

    ``failed`` marks a text that violates any of the ``RULES``, and ``base_failed`` one that is too short or
    mostly repeated phrases. Null or empty text has all counts 0 and is too short. Texts are never truncated.
    Returns one row per input row; same-named columns are overwritten.
    """
    violations = _rule_violations(thresholds)
    result_columns = {
        "broken_rules": F.array_compact(
            F.array(*(F.when(violations[rule], rule) for rule in RULES))
        ),
        "base_failed": violations["too_short"] | violations["repeated_phrases"],
        "failed": reduce(operator.or_, violations.values()),
    }
    return with_struct_fields(
        docs, _compute_text_counts(coalesce_text("text")), [*COUNT_COLUMNS, "n_lines"]
    ).withColumns(result_columns)


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the beta prior to per-host ``n_docs`` and ``n_failed`` by the method of moments.

    Hosts are weighted equally, so a very large one doesn't dominate the prior. Sampling noise from small
    hosts is subtracted from the variance first.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def evaluate_hosts(
    checked_docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Aggregate ``check_rules`` output by non-null host, adding the smoothed ``host_rate`` and ``host_rejected``.

    A host is rejected if that rate is more than two standard deviations above both the threshold and the prior
    mean. The second condition avoids dropping good documents when all hosts in a corpus are equally poor.
    For diagnostics, per-rule columns such as ``n_too_short`` count the host's documents that violate each rule.
    """
    violation_counts = [
        F.count_if(F.array_contains("broken_rules", rule)).alias(f"n_{rule}")
        for rule in RULES
    ]
    host_stats = Scratch(checked_docs.sparkSession).keep(
        checked_docs.select(host, "failed", "broken_rules")
        .toDF("host", "failed", "broken_rules")
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if("failed").alias("n_failed"),
            *violation_counts,
        )
    )
    prior = fit_prior(host_stats)
    posterior_strength = F.col("n_docs") + prior.strength
    posterior_mean = (
        F.col("n_failed") + prior.mean * prior.strength
    ) / posterior_strength
    posterior_std = F.sqrt(
        posterior_mean * (1 - posterior_mean) / (posterior_strength + 1)
    )
    is_rejected = posterior_mean - 2 * posterior_std > max(
        thresholds.max_host_failure_rate, prior.mean
    )
    return host_stats.withColumns(
        {"host_rate": posterior_mean, "host_rejected": is_rejected}
    )


def add_verdicts(
    checked_docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``host_rejected`` and ``kept`` to the output of ``check_rules``, which is scanned twice.

    A document is kept if it violates no rule and its host isn't rejected; with a null host, only the rules
    apply. Duplicate rows each count towards their host. Only rejected hosts are joined back, using a
    size-checked broadcast join or a salted join, so any amount of host skew is tolerated.
    """
    rejected_hosts = (
        evaluate_hosts(checked_docs, host, thresholds)
        .filter("host_rejected")
        .select("host", "host_rejected")
    )
    keyed_docs = (
        checked_docs.drop("host_rejected", "kept")
        .select(host, F.struct("*"))
        .toDF("host", "row")
    )
    is_rejected = F.col("host_rejected").isNotNull()
    return join_lookup(keyed_docs, rejected_hosts, ["host"], "left").select(
        "row.*",
        is_rejected.alias("host_rejected"),
        (~F.col("row.failed") & ~is_rejected).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``add_verdicts`` marks as ``kept``, with all their columns unchanged.

    The rules are evaluated twice, once for host statistics and once to filter, to avoid materialising the texts.
    """
    keyed_docs = docs.select(host, "text", F.struct("*")).toDF(
        "host", "text", "document"
    )
    return (
        add_verdicts(
            check_rules(keyed_docs, thresholds).drop("text"), "host", thresholds
        )
        .filter("kept")
        .select("document.*")
    )
