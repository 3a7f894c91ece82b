"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample and broadcast, and every row is assigned to a leaf. Ground-truth
neighbours for a bounded sample of the queries are computed by brute force over all rows. The number of leaves
probed per query is increased until the sample reaches the target recall, then used for all queries.

Leaves are packed into shards of bounded size, and large leaves are split across shards. Each query is sent
once to every shard it probes, and hot shards are replicated, so the number of rows and queries per task
stays bounded.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.llm.batches import (
    make_block_udf,
    prepare_workers,
    run_start_mask,
    iter_run_slices,
)
from meterproof.llm.columns import sample_by_hash
from meterproof.llm.kmeans_tree import KMeansTree
from meterproof.operators.skew import join_lookup

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_HIT_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)
_SHARD_PROBES_TYPE = pa.list_(
    pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
)
# Element count limits for a score matrix tile, a shard's vectors and the tree's training sample.
_TILE_VALUES = 1 << 20
_SHARD_VALUES = 1 << 22
_SAMPLE_VALUES = 1 << 23
_MIN_ROWS_PER_SHARD = 256
# Floating-point rounding in matrix products can vary with row position, so near ties are rescored.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``sample_rows`` caps the tree's training sample, and ``leaf_size`` counts sampled rows."""

    k: int = 5
    target_recall: float = 0.96
    calibration_queries: int = 256
    sample_rows: int = 50_000
    branching: int = 32
    leaf_size: int = 64


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest-scoring hits per query, breaking ties by smaller id."""
    hits = hits[np.lexsort((hits["vec_id"], -hits["score"], hits["query_id"]))]
    indices = np.arange(len(hits))
    return hits[
        indices - np.maximum.accumulate(indices * run_start_mask(hits["query_id"])) < k
    ]


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's exact ``k`` nearest neighbours in ``vectors``, excluding the query's own id."""
    results = [np.empty(0, _HIT_DTYPE)]
    unit_vectors = _l2_normalise(vectors).T
    kth = min(k, len(ids))
    for tile in iter_run_slices(np.arange(len(queries)) * len(ids) // _TILE_VALUES):
        approx_scores = _l2_normalise(queries[tile]) @ unit_vectors
        approx_scores[query_ids[tile, None] == ids] = -np.inf
        threshold = (
            np.maximum(np.partition(approx_scores, -kth, axis=1)[:, [-kth]], -2)
            - _ROUNDING_TOLERANCE
        )
        rows, columns = np.nonzero(approx_scores >= threshold)
        hits = np.empty(len(rows), _HIT_DTYPE)
        hits["query_id"], hits["vec_id"] = query_ids[tile][rows], ids[columns]
        for chunk in iter_run_slices(
            np.arange(len(rows)) * vectors.shape[1] // _TILE_VALUES
        ):
            query_vectors = queries[tile][rows[chunk]]
            candidates = vectors[columns[chunk]]
            norm_products = np.linalg.norm(query_vectors, axis=1) * np.linalg.norm(
                candidates, axis=1
            )
            hits["score"][chunk] = (query_vectors * candidates).sum(
                axis=1
            ) / norm_products
        results.append(_top_k_hits(hits, k))
    return np.concatenate(results)


def _hits_to_arrow(hits: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(hits[name]) for name in _HIT_DTYPE.names}
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the id and vector of each row with a non-null id and a finite, non-zero norm."""
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("vector") == dimensions)
    return valid_vectors.groupBy("vec_id").agg(
        F.min("vector").cast("array<double>").alias("vector")
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    return sample_by_hash(vectors, "vec_id", n_rows, sample_size).toArrow()


@dataclass(frozen=True)
class _ShardLayout:
    """A k-means tree with the row count and shard range of each node."""

    tree: KMeansTree
    sizes: np.ndarray
    first_shards: np.ndarray
    n_shards: np.ndarray

    @classmethod
    def pack(
        cls, tree: KMeansTree, sizes: np.ndarray, rows_per_shard: int
    ) -> _ShardLayout:
        n_shards = -(-sizes // rows_per_shard)
        padded_sizes = np.where(n_shards > 1, n_shards * rows_per_shard, sizes)
        return cls(
            tree,
            sizes,
            (np.cumsum(padded_sizes) - padded_sizes) // rows_per_shard,
            n_shards,
        )

    def filled_bins(self, query: np.ndarray) -> Iterator[int]:
        return (leaf for leaf in self.tree.best_bins(query) if self.sizes[leaf])

    def visits(self, query: np.ndarray, n_leaves: int, k: int) -> list[dict]:
        """Return the query's ``n_leaves`` best leaves grouped by shard, adding more if they hold at most ``k`` rows."""
        leaves_by_shard, n_rows = defaultdict(list), 0
        for n_probed, leaf in enumerate(self.filled_bins(query), 1):
            for shard in range(
                self.first_shards[leaf], self.first_shards[leaf] + self.n_shards[leaf]
            ):
                leaves_by_shard[shard].append(leaf)
            n_rows += self.sizes[leaf]
            if n_probed >= n_leaves and n_rows > k:
                break
        return [
            {"shard": shard, "leaves": leaves}
            for shard, leaves in leaves_by_shard.items()
        ]


class TreeIndex:
    """A k-means tree index over ``vec_id`` and ``embedding`` that stores each valid row with its leaf.

    Rows are dropped if their id is null, or if their vector is null, is zero, contains a null or non-finite
    value, or differs from the most common dimension. For duplicate ids, the lexicographically smallest vector
    is kept. Other columns are ignored. The same rules apply to queries.
    """

    def __init__(
        self, embeddings: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> None:
        self.spark = embeddings.sparkSession
        self.settings = settings
        self._stored = Scratch(self.spark)
        prepare_workers(self.spark)
        valid_vectors = _filter_valid_vectors(embeddings)
        self.dimensions = (
            valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
            or 1
        )
        self.rows = self._stored.keep(
            _deduplicate_vectors(valid_vectors, self.dimensions)
        )
        self.n_rows = self.rows.count()
        rows_per_task = max(
            self.n_rows // self.spark.sparkContext.defaultParallelism,
            _MIN_ROWS_PER_SHARD,
        )
        self._rows_per_shard = min(rows_per_task, _SHARD_VALUES // self.dimensions + 1)
        self._layout = (
            self.spark.sparkContext.broadcast(self._fit()) if self.n_rows else None
        )

    def _fit(self) -> _ShardLayout:
        sample_size = min(
            self.settings.sample_rows, _SAMPLE_VALUES // self.dimensions + 1
        )
        sample = _l2_normalise(
            _to_matrix(_sample_vectors(self.rows, self.n_rows, sample_size)["vector"])
        ).astype(np.float32)
        tree = KMeansTree.fit(sample, self.settings.branching, self.settings.leaf_size)
        broadcast_tree = self.spark.sparkContext.broadcast(tree)

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(broadcast_tree.value.leaves_of(_to_matrix(vectors)))

        self.rows = self._stored.keep(
            self.rows.withColumn(
                "leaf", make_block_udf(self.spark, assign_leaves, "int")("vector")
            )
        )
        counts = self.rows.groupBy("leaf").count().toArrow()
        sizes = np.bincount(
            counts["leaf"].to_numpy(), counts["count"].to_numpy(), len(tree.children)
        )
        return _ShardLayout.pack(tree, sizes.astype(np.int64), self._rows_per_shard)

    def _exact(self, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
        """Compute exact neighbours for a small set of queries in a single pass over all rows."""
        k = self.settings.k
        broadcast_queries = self.spark.sparkContext.broadcast((query_ids, queries))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hits = np.empty(0, _HIT_DTYPE)
            for batch in batches:
                batch_hits = _exact_knn(
                    *broadcast_queries.value,
                    batch["vec_id"].to_numpy(),
                    _to_matrix(batch["vector"]),
                    k,
                )
                hits = _top_k_hits(np.concatenate([hits, batch_hits]), k)
            yield from _hits_to_arrow(hits).to_batches()

        return _rank_hits(self.rows.mapInArrow(scan_partition, _HIT_SCHEMA), k)

    def _calibrate(self, queries: DataFrame, n_queries: int) -> tuple[int, float]:
        """Return the minimum leaf probe count that meets the target recall on a query sample, and the measured recall."""
        sample = _sample_vectors(queries, n_queries, self.settings.calibration_queries)
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["vector"])
        # Safe to collect: there are at most k true neighbours per sampled query.
        ground_truth = (
            self.rows.join(F.broadcast(self._exact(ids, vectors)), "vec_id")
            .groupBy("query_id", "leaf")
            .count()
        )
        true_counts = {
            (query_id, leaf): count for query_id, leaf, count in ground_truth.collect()
        }
        leaf_iters = {
            query_id: self._layout.value.filled_bins(query)
            for query_id, query in zip(ids.tolist(), vectors)
        }
        n_leaves = 0
        n_found = 0
        n_true = sum(true_counts.values())
        while n_found < min(self.settings.target_recall, 1) * n_true:
            n_leaves += 1
            n_found += sum(
                true_counts.get((query_id, next(leaves)), 0)
                for query_id, leaves in leaf_iters.items()
            )
        return n_leaves, n_found / n_true if n_true else 1.0

    def _hits(self, queries: DataFrame, n_leaves: int) -> DataFrame:
        layout, k = self._layout, self.settings.k

        def plan_probes(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (
                    layout.value.visits(query, n_leaves, k)
                    for query in _to_matrix(vectors)
                ),
                _SHARD_PROBES_TYPE,
            )

        def assign_shards(_: pa.Array, leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            leaf_ids = leaves.to_numpy()
            return pa.array(
                layout.value.first_shards[leaf_ids]
                + hashes.to_numpy() % layout.value.n_shards[leaf_ids]
            )

        def search_shard(rows: pa.Table, shard_probes: pa.Table) -> pa.Table:
            results = [np.empty(0, _HIT_DTYPE)]
            if len(rows) and len(shard_probes):
                rows = rows.sort_by("leaf")
                ids = rows["vec_id"].to_numpy()
                vectors = _to_matrix(rows["vector"])
                leaves = rows["leaf"].to_numpy()
                query_ids = shard_probes["query_id"].to_numpy()
                query_vectors = _to_matrix(shard_probes["query"])
                probed_leaves = pc.list_flatten(shard_probes["leaves"]).to_numpy()
                order = np.argsort(probed_leaves)
                probed_leaves = probed_leaves[order]
                query_indices = pc.list_parent_indices(
                    shard_probes["leaves"]
                ).to_numpy()[order]
                for leaf in iter_run_slices(leaves):
                    matched = query_indices[
                        slice(
                            *np.searchsorted(
                                probed_leaves, leaves[leaf.start] + np.arange(2)
                            )
                        )
                    ]
                    results.append(
                        _exact_knn(
                            query_ids[matched],
                            query_vectors[matched],
                            ids[leaf],
                            vectors[leaf],
                            k,
                        )
                    )
                    if sum(map(len, results)) > _TILE_VALUES:
                        results = [_top_k_hits(np.concatenate(results), k)]
            return _hits_to_arrow(_top_k_hits(np.concatenate(results), k))

        probes_udf = make_block_udf(
            self.spark, plan_probes, "array<struct<shard: long, leaves: array<int>>>"
        )
        partitioned = queries.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "vec_id"
        )
        probes = self._stored.keep(
            partitioned.toDF("query_id", "query").select(
                "*", F.inline(probes_udf("query"))
            )
        )
        n_replicas = F.ceil(F.count("*") / self._rows_per_shard).alias("n_lanes")
        replica_counts = self._stored.keep(probes.groupBy("shard").agg(n_replicas))
        shard = make_block_udf(self.spark, assign_shards, "long")(
            "vector", "leaf", F.xxhash64("vec_id")
        )

        def group_by_salted_shard(df: DataFrame, salt: Column):
            salted = (
                join_lookup(df, replica_counts, ["shard"])
                .withColumn("lane", salt)
                .drop("n_lanes")
            )
            return salted.toDF(*salted.columns).groupBy("shard", "lane")

        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
        grouped_rows = group_by_salted_shard(
            self.rows.withColumn("shard", shard), all_salts
        )
        grouped_probes = group_by_salted_shard(
            probes, F.pmod(F.xxhash64("query_id"), "n_lanes")
        )
        return grouped_rows.cogroup(grouped_probes).applyInArrow(
            search_shard, _HIT_SCHEMA
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours (all rows if fewer), excluding its own id.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine similarity),
        with ties broken by smaller id. ``leaf_visits`` and ``calibrated_recall`` report the probe count chosen
        and the recall measured during calibration. The result is empty if there are no queries or indexed rows.
        """
        valid_queries = self._stored.keep(
            _deduplicate_vectors(_filter_valid_vectors(queries), self.dimensions)
        )
        n_queries = valid_queries.count()
        if n_queries and self.n_rows:
            n_leaves, recall = self._calibrate(valid_queries, n_queries)
            hits = self._hits(valid_queries, n_leaves)
        else:
            n_leaves = 0
            recall = 1.0
            hits = self.spark.createDataFrame([], _HIT_SCHEMA)
        calibration = {
            "leaf_visits": F.lit(n_leaves),
            "calibrated_recall": F.lit(recall),
        }
        return _rank_hits(hits, self.settings.k).withColumns(calibration)
