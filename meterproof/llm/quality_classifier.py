"""Quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

The features follow Wang and Manning, "Baselines and Bigrams" (2012), and the solver follows Hsieh et al., "A
Dual Coordinate Descent Method for Large-scale Linear SVM" (2008). Class counts are computed over all training
rows. The rows are then randomly partitioned into shards of bounded size, each task trains on one shard, and
the weights are averaged. Feature hashing keeps the model size independent of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.llm.batches import (
    Words,
    make_block_udf,
    to_list_array,
    run_start_mask,
    rolling_hashes,
)
from meterproof.llm.columns import broadcast_if_small, group_round_robin, sample_by_hash

_HASH_BITS = 20
_REPEAT_LEVELS = 10
# A word's shape collapses each run of uppercase letters, lowercase letters or digits into one character.
_WORD_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)
# Word, word-shape and repetition features use separate index ranges.
_FEATURE_GROUP_OFFSETS = np.array([0, 1, 2]) << _HASH_BITS
N_FEATURES = int(_FEATURE_GROUP_OFFSETS[-1]) + 2 * _REPEAT_LEVELS
_FEATURES_PER_SHARD = 2_000_000
_DELTA_ESCAPE = 2**16 - 1
_MAX_EPOCHS, _TOLERANCE = 50, 0.05
# A margin of 1, where the hinge loss reaches zero, maps to a score of 0.95.
_SCORE_SLOPE = 3.0


def _hash_ngrams(tokens: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Return each row's distinct hashed n-grams as sorted keys, packed as ``row << 32 | feature``."""
    ngram_hashes = (rolling_hashes(tokens, n) >> np.uint64(64 - _HASH_BITS)).astype(
        np.int64
    )
    start_rows = rows[: len(ngram_hashes)]
    keys = np.sort((start_rows << 32 | ngram_hashes)[start_rows == rows[n - 1 :]])
    return keys[run_start_mask(keys)]


def extract_binary_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's active feature indices: unigrams and bigrams of words and of word shapes.

    Binary features can't capture n-gram repetition, so ten extra features encode whether the fraction of
    duplicate bigrams is above or below each of ten evenly spaced thresholds.
    """
    words = Words.of(texts)
    shapes = words.distinct
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_tokens = Words(
        shapes.dictionary, shapes.indices.to_numpy()[words.codes], words.rows
    )
    token_streams = zip((words.hashes(), shape_tokens.hashes()), _FEATURE_GROUP_OFFSETS)
    ngram_keys = [
        _hash_ngrams(tokens, words.rows, n) + offset
        for tokens, offset in token_streams
        for n in (1, 2)
    ]

    n_bigrams = np.bincount(words.rows, minlength=len(texts)) - 1
    rows = np.flatnonzero(n_bigrams > 0)[:, None]
    repeat_rates = (
        1
        - np.bincount(ngram_keys[1] >> 32, minlength=len(texts))[rows] / n_bigrams[rows]
    )
    levels = np.arange(_REPEAT_LEVELS)
    repeat_keys = rows << 32 | _FEATURE_GROUP_OFFSETS[-1] + 2 * levels + (
        repeat_rates * _REPEAT_LEVELS > levels + 0.5
    )
    keys = np.sort(np.concatenate([*ngram_keys, repeat_keys.ravel()]))
    return to_list_array(
        keys.astype(np.int32), np.bincount(keys >> 32, minlength=len(texts))
    )


def delta_encode(feature_lists: pa.ListArray) -> pa.ListArray:
    """Delta-encode ascending feature indices, using two bytes per value instead of four.

    ``_DELTA_ESCAPE`` advances the index by that amount without emitting a feature, so deltas can be any size.
    """
    features = feature_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    n_escapes, remainders = np.divmod(
        np.where(run_start_mask(rows), features, np.diff(features, prepend=0)),
        _DELTA_ESCAPE,
    )
    deltas = np.full(len(remainders) + n_escapes.sum(), _DELTA_ESCAPE, np.uint16)
    deltas[np.cumsum(n_escapes + 1) - 1] = remainders
    return to_list_array(
        deltas.view(np.int16),
        np.bincount(rows, n_escapes + 1, len(feature_lists)).astype(np.int64),
    )


def delta_decode(encoded: pa.ListArray) -> pa.ListArray:
    """Decode the output of ``delta_encode`` back into feature indices."""
    deltas = encoded.flatten().to_numpy().view(np.uint16)
    rows = pc.list_parent_indices(encoded).to_numpy()
    prefix_sums = np.cumsum(deltas, dtype=np.int64)
    is_feature = deltas != _DELTA_ESCAPE
    features = prefix_sums - np.maximum.accumulate(
        (prefix_sums - deltas) * run_start_mask(rows)
    )
    return to_list_array(
        features[is_feature].astype(np.int32),
        np.bincount(rows[is_feature], minlength=len(encoded)),
    )


def _packed_indicators(texts: pa.Array) -> pa.ListArray:
    return delta_encode(extract_binary_features(texts))


def _scale_features(
    feature_lists: pa.ListArray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix (rows, features, values) of ratios, L2-normalised per row and feature group."""
    features = feature_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    values = ratios[features]
    groups = rows * len(_FEATURE_GROUP_OFFSETS) + (features >> _HASH_BITS)
    norms = np.sqrt(np.bincount(groups, values**2)).astype(np.float32)
    return rows, features, values / np.maximum(norms, 1e-12)[groups]


def solve_svm_dual(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    cost: float,
) -> np.ndarray:
    """Minimise ``|w|² / 2 + cost * hinge loss`` over a sparse matrix. The last weight is the intercept."""
    row_offsets = np.searchsorted(rows, np.arange(1, len(targets)))
    examples = list(
        zip(
            np.split(features, row_offsets),
            np.split(values, row_offsets),
            targets.tolist(),
        )
    )
    hessian_diag = np.bincount(rows, values**2, len(targets)) + 1
    weights = np.zeros(N_FEATURES + 1)
    alphas = np.zeros(len(targets))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(targets)).tolist():
            row_features, row_values, target = examples[row]
            gradient = target * (weights[row_features] @ row_values + weights[-1]) - 1
            step = (
                min(max(alphas[row] - gradient / hessian_diag[row], 0), cost)
                - alphas[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                alphas[row] += step
                weights[row_features] += step * target * row_values
                weights[-1] += step * target
        if max_violation < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Fitted log-count ratio and weight for each feature. The last weight is the intercept."""

    ratios: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _scale_features(
            extract_binary_features(texts), self.ratios
        )
        margins = np.bincount(
            rows, self.weights[features] * values, len(texts)
        ) + float(self.weights[-1])
        return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def _to_dense_vector(table: pa.Table, column: str, length: int) -> np.ndarray:
    return np.bincount(table["feature"].to_numpy(), table[column].to_numpy(), length)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's rate in good versus bad rows, smoothed towards its overall rate."""

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_FEATURES), np.int64)
        for batch in batches:
            for label in (0, 1):
                feature_lists = delta_decode(
                    batch["gaps"].filter(pc.equal(batch["label"], label))
                )
                counts[label] += np.bincount(
                    feature_lists.flatten().to_numpy(), minlength=N_FEATURES
                )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
        )

    partial_counts = examples.select("label", "gaps").mapInArrow(
        count_by_class, "feature long, bad long, good long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    bad_counts, good_counts = (
        _to_dense_vector(totals, name, N_FEATURES) for name in ("bad", "good")
    )
    n_bad, n_good = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    if not n_bad or not n_good:
        return np.zeros(N_FEATURES, np.float32)
    smoothing = 1 / n_bad + 1 / n_good
    return np.log(
        (good_counts / n_good + smoothing) / (bad_counts / n_bad + smoothing)
    ).astype(np.float32)


def _fit_averaged_weights(
    examples: DataFrame, ratios: np.ndarray, cost: float, features_per_shard: int
) -> np.ndarray:
    n_entries = examples.agg(F.sum(F.size("gaps") + 1)).first()[0] or 1
    n_shards = math.ceil(n_entries / features_per_shard)
    broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        targets = 2 * shard["label"].to_numpy() - 1
        weights = solve_svm_dual(
            *_scale_features(
                delta_decode(shard["gaps"].combine_chunks()), broadcast_ratios.value
            ),
            targets,
            cost,
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    shard_weights = group_round_robin(sharded, "shard", n_shards).applyInArrow(
        fit_shard, "feature long, weight double"
    )
    totals = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    return (_to_dense_vector(totals, "weight", N_FEATURES + 1) / n_shards).astype(
        np.float32
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    features_per_shard: int = _FEATURES_PER_SHARD,
    max_labels: int | None = 1_000_000,
) -> QualityModel:
    """Train on the full ``text`` of the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Labelled ids are downsampled to ``max_labels`` by a hash of the id. The default keeps the labels small
    enough to broadcast, so training never shuffles the corpus. ``None`` uses all labels.

    Null ids and other label values are ignored, and conflicting labels resolve to 0. Documents are not
    deduplicated. With only one class, all texts get that class; with no labelled rows, all score 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    featurise = make_block_udf(docs.sparkSession, _packed_indicators, "array<short>")
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = scratch.keep(valid_labels)
        if max_labels is not None and (n_labels := valid_labels.count()) > max_labels:
            valid_labels = scratch.keep(
                sample_by_hash(valid_labels, "doc_id", n_labels, max_labels)
            )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast_if_small(valid_labels), "doc_id"
        )
        row_hash = F.xxhash64("doc_id", "text").alias("draw")
        examples = scratch.keep(
            labelled_docs.select(row_hash, "label", featurise("text").alias("gaps"))
        )
        ratios = _log_count_ratios(examples)
        return QualityModel(
            ratios, _fit_averaged_weights(examples, ratios, cost, features_per_shard)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if the score is at least 0.5.

    The score increases with the margin but isn't a calibrated probability. Null or empty text is scored by
    the intercept alone. Returns one row per input row, with no shuffle; same-named columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    scored = docs.withColumn(
        "score", make_block_udf(docs.sparkSession, score_batch, "double")("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
