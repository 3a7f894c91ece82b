"""Exact Jaccard similarity join on word n-grams using prefix filtering, and near-duplicate grouping.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With all shingles
sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets are joined on
prefix shingles, candidate pairs are pruned by the length, positional and suffix filters, and each remaining
pair is verified once. Shingles are compared by their 64-bit hashes.

Three optimisations keep the cost proportional to the corpus size without missing a match:

- Documents whose prefix shingles occur nowhere else are excluded from the join.
- Identical sets are deduplicated before the join.
- When grouping, each document is first compared with one hub document. After that, only cross-group pairs
  are generated, which avoids a pairwise comparison within large groups of near duplicates.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.llm.batches import make_block_udf, to_list_array
from meterproof.llm.columns import broadcast_if_small, coalesce_text
from meterproof.llm.shingles import with_shingle_sets, compute_set_stats
from meterproof.operators.graphs import connected_components
from meterproof.operators.skew import splittable_join

# Each suffix is hashed into 256 buckets. These columns hold one bit per bucket, set if its size is odd.
_PARITY_COLUMNS = ["parity_0", "parity_1", "parity_2", "parity_3"]
# Hub rounds continue only while the remaining pairs per posting exceed this threshold.
_PAIRS_PER_POSTING = 256
# Maximum relative difference between set sizes in the same band.
_BAND_WIDTH = 0.005


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of ``width``-word shingles have a Jaccard index of at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be from 1 to 100 percent"
            )

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def within_reach(self, n_shared: Column, size: Column) -> Column:
        """Check whether a set shares enough shingles with the rest of the corpus for a match to be possible."""
        return (size > 0) & (100 * n_shared >= self.percent * size)


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per shared prefix shingle, with the positional fields that the filters need."""

    def build_postings(sorted_sets: pa.ListArray, prefix_lengths: pa.Array) -> pa.Array:
        shingles = sorted_sets.flatten().to_numpy()
        prefix_lengths = prefix_lengths.to_numpy()
        lengths = sorted_sets.value_lengths().to_numpy()
        ends = np.repeat(np.cumsum(lengths), prefix_lengths)
        offsets = np.arange(prefix_lengths.sum()) - np.repeat(
            np.cumsum(prefix_lengths) - prefix_lengths, prefix_lengths
        )
        positions = ends - np.repeat(lengths, prefix_lengths) + offsets
        fields = {
            "shingle": pa.array(shingles[positions]),
            "previous": pa.array(shingles[positions - 1], mask=offsets == 0),
            "remaining": pa.array(ends - positions),
        }
        for i, name in enumerate(_PARITY_COLUMNS):
            bits = np.where(shingles >> 6 & 3 == i, 1 << (shingles & 63), 0)
            cumulative_xor = np.r_[0, np.bitwise_xor.accumulate(bits)]
            fields[name] = pa.array(cumulative_xor[ends] ^ cumulative_xor[positions])
        return to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            prefix_lengths,
        )

    posting_schema = ", ".join(
        f"{name}: long"
        for name in ["shingle", "previous", "remaining", *_PARITY_COLUMNS]
    )
    postings_udf = make_block_udf(
        sets.sparkSession, build_postings, f"array<struct<{posting_schema}>>"
    )
    min_overlap = F.expr(f"(size * {similarity.percent} + 99) div 100")
    return sets.select(
        "doc_id",
        "size",
        F.inline(postings_udf("shared", F.size("shared") - min_overlap + 1)),
    )


def _candidate_filter(similarity: SimilarityConfig) -> Column:
    """Build the filter on postings ``one`` and ``other``. A matching pair passes at its first common shingle."""
    left, right = F.col("one"), F.col("other")

    def meets_threshold(overlap: Column) -> Column:
        return similarity.holds(overlap, left["size"], right["size"])

    # Each bucket with differing parity implies a shingle that is in only one of the two suffixes.
    min_unmatched = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_COLUMNS
    )
    length_filter = meets_threshold(F.least(left["size"], right["size"]))
    positional_filter = meets_threshold(F.least(left["remaining"], right["remaining"]))
    suffix_filter = meets_threshold(
        F.shiftright(left["remaining"] + right["remaining"] - min_unmatched, 1)
    )
    return (
        (left["group"] != right["group"])
        & length_filter
        & positional_filter
        & suffix_filter
    )


def _as_join_side(postings: DataFrame, alias: str) -> DataFrame:
    return postings.select(
        "shingle", F.struct(*postings.drop("shingle").columns).alias(alias)
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct cross-group pairs whose probe and posting share a shingle and pass the filters.

    Each shingle's postings are banded by size, and a probe joins only the bands whose best case passes the
    length and positional filters. This avoids generating most of the pairs those filters would reject.
    """
    left, right = F.col("one"), F.col("other")
    banded = _as_join_side(postings, "other").withColumn(
        "band", F.floor(F.log(right["size"]) / _BAND_WIDTH)
    )
    band_stats = banded.groupBy("shingle", "band").agg(
        F.min("other.size").alias("least_size"),
        F.max("other.remaining").alias("most_remaining"),
    )
    shares_previous_shingle = F.coalesce(
        left["previous"] == right["previous"], F.lit(False)
    )
    is_canonical_order = right["in_majority"] | (left["doc_id"] < right["doc_id"])
    return (
        splittable_join(_as_join_side(probes, "one"), band_stats, ["shingle"])
        .filter(
            similarity.holds(
                F.least(left["remaining"], "most_remaining"),
                left["size"],
                F.col("least_size"),
            )
        )
        .join(banded, ["shingle", "band"])
        .filter(
            is_canonical_order
            & ~shares_previous_shingle
            & _candidate_filter(similarity)
        )
        .select(
            F.least("one.doc_id", "other.doc_id"),
            F.greatest("one.doc_id", "other.doc_id"),
        )
        .toDF("doc_id", "other_id")
        .distinct()
    )


def _find_hub_candidates(
    postings: DataFrame, similarity: SimilarityConfig, attempt: int
) -> DataFrame:
    """Pair each document with at most one hub: that of its most frequent shingle that passes the filters.

    A shingle's first hub is the document with the fewest rarer shingles, which is likely to be the source
    of the other copies. Later hubs are sampled from outside the shingle's largest group.
    """
    rank = (
        F.xxhash64("doc_id", F.lit(attempt))
        if attempt
        else F.col("size") - F.col("remaining")
    )
    comparison_cols = postings.drop("previous", "in_majority").columns
    hubs = (
        postings.filter(~F.col("in_majority"))
        .groupBy("shingle")
        .agg(
            F.min(
                F.struct(rank, *(name for name in comparison_cols if name != "shingle"))
            ).alias("other")
        )
    )
    return (
        splittable_join(
            _as_join_side(postings.select(comparison_cols), "one"), hubs, ["shingle"]
        )
        .filter(_candidate_filter(similarity))
        .groupBy("one.doc_id")
        .agg(F.min_by("other.doc_id", "one.remaining").alias("hub"))
        .groupBy(F.least("doc_id", "hub"), F.greatest("doc_id", "hub"))
        .agg(F.max("doc_id").alias("doc_id"), F.min("hub").alias("other_id"))
        .select("doc_id", "other_id")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the materialised ``pairs`` that match, with their ``jaccard`` index. Only their sets are shuffled."""
    other_ids = broadcast_if_small(pairs.select("other_id").distinct())
    other_sets = sets.toDF("other_id", "other_size", "other_shared").join(
        other_ids, "other_id", "left_semi"
    )
    overlap = F.col("overlap")
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        sets.join(broadcast_if_small(pairs), "doc_id")
        .transform(splittable_join, other_sets, ["other_id"])
        .withColumn(
            "overlap",
            F.explode(
                F.array(
                    F.size(F.array_intersect("shared", "other_shared")).cast("long")
                )
            ),
        )
        .filter(similarity.holds(overlap, size, other_size))
        .select(
            "doc_id",
            "other_id",
            (overlap / (size + other_size - overlap)).alias("jaccard"),
        )
    )


def _find_cross_group_postings(
    postings: DataFrame, groups: DataFrame, scratch: Scratch
) -> tuple[DataFrame, float, int]:
    """Return the postings of shingles that span multiple groups, their potential pair count, and their row count."""
    labelled = (
        postings.drop("group", "in_majority")
        .join(broadcast_if_small(groups), "doc_id", "left")
        .withColumn("group", F.coalesce("group", "doc_id"))
    )
    shingle_stats = scratch.keep(
        labelled.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("holders"),
            F.max("count").alias("most"),
            F.max_by("group", "count").alias("main"),
        )
        .filter("most < holders")
    )
    minority_count = (F.col("holders") - F.col("most")).cast("double")
    n_pairs, n_postings = shingle_stats.agg(
        F.sum(minority_count * F.col("holders")), F.sum("holders")
    ).first()
    cross_group = labelled.join(
        broadcast_if_small(shingle_stats.select("shingle", "main")), "shingle"
    )
    flagged = cross_group.withColumn(
        "in_majority", F.col("group") == F.col("main")
    ).select(postings.columns)
    return scratch.keep(flagged), n_pairs or 0, n_postings or 0


class _SimilarityIndex:
    """Materialised tables used by the similarity join.

    ``documents`` maps each id to ``original``, the lowest id with the same set. ``sets`` holds the originals
    that could match, with their ``shared`` shingles by ascending frequency. ``postings`` holds their prefixes.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
    ) -> None:
        self.similarity, self.work = similarity, scratch
        self._tried: list[DataFrame] = []
        texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.col("doc_id").isNotNull()
        )
        # This result and the frequencies are far smaller than their shuffles. Rebalancing avoids many small files.
        set_stats = scratch.keep(
            compute_set_stats(texts, similarity.width).hint("rebalance")
        )
        originals = scratch.keep(
            set_stats.filter(similarity.within_reach(F.col("n_shared"), F.col("size")))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        self.documents = set_stats.join(
            originals.toDF("digest", "original"), "digest", "left"
        ).select(
            "doc_id",
            "size",
            "digest",
            "n_rows",
            F.coalesce("original", "doc_id").alias("original"),
        )
        self.sets = scratch.keep(self._rare_first(texts, originals))
        postings = scratch.keep(_build_prefix_postings(self.sets, similarity))
        self.postings = postings.withColumns(
            {"group": F.col("doc_id"), "in_majority": F.lit(False)}
        )

    def _rare_first(self, texts: DataFrame, originals: DataFrame) -> DataFrame:
        """Sort each set by exact shingle frequency. Shingles that occur once sort first and need not be stored."""
        original_texts = texts.join(
            broadcast_if_small(originals.toDF("wanted", "doc_id")), "doc_id"
        )
        doc_shingles = self.work.keep(
            with_shingle_sets(original_texts, self.similarity.width)
            .filter("digest = wanted")
            .select("doc_id", "shingles")
        ).select(
            "doc_id",
            F.size("shingles").cast("long").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        frequencies = self.work.keep(
            doc_shingles.groupBy("shingle")
            .count()
            .filter("count > 1")
            .hint("rebalance")
        )
        return (
            doc_shingles.join(frequencies, "shingle")
            .groupBy("doc_id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
                    "ranked"
                )
            )
            .select(
                "doc_id",
                "size",
                F.explode(F.array(F.array_distinct("ranked.shingle"))).alias("shared"),
            )
            .filter(
                self.similarity.within_reach(
                    F.size("shared").cast("long"), F.col("size")
                )
            )
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify the ``pairs`` not checked by an earlier call, and return those that match."""
        new_pairs = pairs.withColumn(
            "pair", F.sort_array(F.array("doc_id", "other_id"))
        )
        for checked_pairs in self._tried:
            new_pairs = new_pairs.join(checked_pairs, "pair", "left_anti")
        self._tried.append(self.work.keep(new_pairs))
        return _verified(self._tried[-1].drop("pair"), self.sets, self.similarity)

    def _merged(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = self.work.keep(self.links(pairs).drop("jaccard"))
        if edges.isEmpty():
            return groups
        return self.work.keep(
            connected_components(groups.union(edges), self.work).toDF("doc_id", "group")
        )

    def groups(self) -> DataFrame:
        """Assign each matched original a ``group``, the lowest id in its connected component."""
        postings, prev_n_pairs = self.postings, math.inf
        groups = postings.select("doc_id", "group").limit(0)
        for attempt in itertools.count():
            groups = self._merged(
                groups, _find_hub_candidates(postings, self.similarity, attempt)
            )
            postings, n_pairs, n_postings = _find_cross_group_postings(
                postings, groups, self.work
            )
            if n_pairs <= _PAIRS_PER_POSTING * n_postings or 2 * n_pairs > prev_n_pairs:
                break
            prev_n_pairs = n_pairs
        return self._merged(
            groups,
            _find_candidate_pairs(
                postings.filter(~F.col("in_majority")), postings, self.similarity
            ),
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Pairs have ``doc_id < other_id`` and a ``jaccard`` index, and identify each set by its lowest id. The second
    table maps every ``doc_id`` to that ``original``. Edge cases are handled as in ``find_duplicate_groups``.
    Prefer that function if large groups of near duplicates are expected, as their pairs grow quadratically.
    """
    output_scratch = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        index = _SimilarityIndex(docs, similarity, scratch)
        matches = index.links(
            _find_candidate_pairs(index.postings, index.postings, similarity)
        )
        return output_scratch.keep(matches), output_scratch.keep(
            index.documents.select("doc_id", "original")
        )


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Texts are not truncated. A text that is null or has no words has no shingles and matches nothing. Rows
    with a null id are dropped. Rows that share an id count as one document, using the largest of their sets;
    ``n_rows`` counts them and ``digest`` identifies that set. Other columns are ignored. Empty input returns
    an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = _SimilarityIndex(docs, similarity, scratch)
        grouped = index.documents.join(
            index.groups().toDF("original", "group"), "original", "left"
        )
        component_id = F.coalesce("group", "original").alias("component_id")
        result = grouped.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id,
            "n_rows",
            "digest",
        )
        return Scratch(docs.sparkSession).keep(result)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest id per group from ``find_duplicate_groups``, plus all rows with a null id."""
    groups = find_duplicate_groups(docs, similarity)
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    retained = rows.join(
        broadcast_if_small(
            groups.filter(~is_canonical | has_duplicate_id).select("doc_id")
        ),
        "doc_id",
        "left_anti",
    )
    duplicate_ids = groups.filter(is_canonical & has_duplicate_id).select(
        "doc_id", F.col("digest").alias("wanted")
    )
    if duplicate_ids.isEmpty():
        return retained.select("document.*")
    duplicate_rows = with_shingle_sets(
        rows.join(broadcast_if_small(duplicate_ids), "doc_id"), similarity.width
    )
    first_by_text = F.min_by("document", coalesce_text("text")).alias("document")
    deduplicated = (
        duplicate_rows.filter("digest = wanted").groupBy("doc_id").agg(first_by_text)
    )
    return retained.select("document.*").union(deduplicated.select("document.*"))
