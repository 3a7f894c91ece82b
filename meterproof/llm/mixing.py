"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including the document, divided by the source's target. Sorting by finish time and
truncating at the budget interleaves the queues so that the target proportions hold throughout the mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.frames import create_small_df
from meterproof.llm.columns import WORD_PATTERN, coalesce_text
from meterproof.operators.skew import join_lookup, with_row_number

Weights = Mapping[str | None, float] | Sequence[float]
_MAX_ROWS_PER_RANGE = 100_000
_MIN_WORDS_PER_PART = 100_000


def _document_identity() -> Column:
    return F.struct("doc_id", F.xxhash64(_source_key(), "text").alias("content")).alias(
        "identity"
    )


def _source_key() -> Column:
    """Return a non-null source key that preserves sort order, with the null source last."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))


@dataclass(frozen=True)
class Mix:
    """A mixing plan backed by materialised tables.

    ``documents`` holds each document's ``size``, and ``sources`` holds each source's ``source_size``,
    ``weight`` and ``target``. ``schedule`` has one row per document occurrence, with its ``epoch``, virtual
    ``finish`` time and ``word_offset`` (the number of preceding words in the mix). The mix contains at most
    ``budget`` words.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame
    budget: float

    def report(self) -> DataFrame:
        """Return each document with its source statistics and ``taken``, its sampled word count including repeats."""
        sampled_words = self.schedule.groupBy("identity").agg(
            F.sum("size").alias("taken")
        )
        doc_stats = join_lookup(
            self.documents.join(sampled_words, "identity", "left"),
            self.sources,
            ["queue"],
        )
        return doc_stats.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled rows of ``docs`` in mix order, with all columns unchanged.

        Partitioning by word offset roughly balances word counts across partitions and avoids the extra pass
        over the text that a global sort needs to sample its range boundaries.
        """
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(
            int(self.budget // _MIN_WORDS_PER_PART) + 1, shuffle_partitions
        )
        partition_id = (F.col("word_offset") / (self.budget + 1) * n_partitions).cast(
            "int"
        )
        unique_docs = docs.select(
            _document_identity(), F.struct("*").alias("document")
        ).dropDuplicates(["identity"])
        partitioned = unique_docs.join(self.schedule, "identity").repartitionById(
            n_partitions, partition_id
        )
        return partitioned.sortWithinPartitions("word_offset").select("document.*")


def _with_weights(sources: DataFrame, weights: Weights, n_sources: int) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        queue_weights = weights_df.select(_source_key().alias("queue"), "weight")
        return sources.join(queue_weights, "queue", "left").fillna(0.0, ["weight"])
    ranked = with_row_number(
        sources.withColumn("corpus", F.lit(0)), "corpus", "queue", "rank", n_sources
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.get(F.lit(list(map(float, weights))), weight_index).alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no target exceeds its source's capacity."""
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        exhausted = capacity <= weight * words_per_weight
        capped_words, remaining_weight = sources.agg(
            F.sum(F.when(exhausted, capacity)), F.sum(F.when(~exhausted, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / remaining_weight
            if remaining_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_word_offsets(
    df: DataFrame, group_cols: list[str], order_cols: list[str], output_col: str
) -> DataFrame:
    """Add an exclusive prefix sum of ``size`` per group, sorting each ``range`` in parallel.

    ``range`` must be non-decreasing in the intended row order. Only the per-range subtotals are combined in
    a single task.
    """
    keys = [*group_cols, "range"]

    def exclusive_prefix_sum(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    subtotals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    offsets = subtotals.select(
        *keys, exclusive_prefix_sum(group_cols, ["range"]).alias("range_offset")
    )
    joined = df.withColumn(output_col, exclusive_prefix_sum(keys, order_cols)).join(
        offsets, keys
    )
    return joined.withColumn(
        output_col, F.col(output_col) + F.col("range_offset")
    ).drop("range", "range_offset")


def _schedule_epochs(
    documents: DataFrame, sources: DataFrame, seed: int, rows_per_range: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its target and assign virtual finish times."""
    active_sources = sources.filter("target > 0").select(
        "queue", "n_docs", "source_size", "target"
    )
    n_epochs = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    n_ranges = F.ceil(F.col("n_docs") / rows_per_range)
    epoch_docs = (
        join_lookup(documents.filter("size > 0"), active_sources, ["queue"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn(
            "draw",
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "identity"), 12)
            / 2**52,
        )
        .withColumn(
            "range", F.col("epoch") * n_ranges + F.floor(F.col("draw") * n_ranges)
        )
    )
    with_offsets = _with_word_offsets(
        epoch_docs, ["queue"], ["draw", "identity"], "ahead"
    )
    finish = (F.col("ahead") + F.col("size")) / F.col("target")
    return with_offsets.filter("ahead < target").select(
        "identity", "queue", "epoch", "size", finish.alias("finish")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget_share`` times the words in ``docs``, using each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list assigned
    round-robin to the sources in code-point order, with the null source last. Documents are never split, and
    each source ends within one document of its target. The result is deterministic given the rows and ``seed``.

    Null or empty text has size 0 and is never sampled. Rows are deduplicated on ``doc_id``, ``source`` and
    ``text``, treating nulls as equal. Ties in finish time are broken by source order. Other columns are
    ignored, and empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that aren't negative, and at least one epoch"
        )
    spark = docs.sparkSession
    scratch = Scratch(spark)
    size = F.regexp_count(coalesce_text("text"), F.lit(WORD_PATTERN)).cast("long")
    documents = scratch.keep(
        docs.select(
            _document_identity(), _source_key().alias("queue"), size.alias("size")
        ).distinct()
    )
    source_stats = scratch.keep(
        documents.groupBy("queue").agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
        )
    )
    n_sources, n_docs, n_words = source_stats.agg(
        F.count("*"), F.sum("n_docs"), F.sum("source_size")
    ).first()
    n_docs = n_docs or 0
    budget = budget_share * (n_words or 0)
    sources = _with_targets(
        scratch.keep(_with_weights(source_stats, weights, n_sources)),
        budget,
        max_epochs,
    )

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_range = min(n_docs // (4 * shuffle_partitions) + 1, _MAX_ROWS_PER_RANGE)
    queued = scratch.keep(_schedule_epochs(documents, sources, seed, rows_per_range))
    # Words are spread evenly over virtual time 0 to 1, so equal-width ranges are balanced without sampling.
    n_ranges = math.ceil(budget_share * n_docs / rows_per_range)
    bucketed = queued.withColumn(
        "range", F.floor(F.least("finish", F.lit(2.0)) * n_ranges)
    )
    with_offsets = _with_word_offsets(bucketed, [], ["finish", "queue"], "word_offset")
    schedule = with_offsets.filter(F.col("word_offset") + F.col("size") <= budget)
    source = F.when(F.col("queue") != "~", F.substr("queue", F.lit(2)))
    return Mix(
        documents, sources.withColumn("source", source), scratch.keep(schedule), budget
    )
