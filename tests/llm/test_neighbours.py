import math
from dataclasses import replace

import numpy as np
import pytest

from meterproof.frames import create_small_df
from meterproof.llm import queries
from meterproof.llm.kmeans_tree import KMeansTree
from meterproof.llm.neighbours import SearchSettings, TreeIndex
from tests.llm.corpora import read_parquet_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, settings


def make_embeddings(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def check_and_compute_recall(result_df, vectors, query_ids):
    """Validate ranks and scores against brute-force cosine similarity, and return recall@5."""
    rows = collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score")
    unit_vectors = l2_normalize(vectors)
    n_hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, _, ids, scores = map(list, zip(*rows[5 * i : 5 * i + 5]))
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-14)
        )
        n_hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return n_hits / len(rows)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = l2_normalize(np.random.default_rng(0).normal(size=(2000, 8)))
    tree = KMeansTree.fit(points, branching=4, leaf_size=20)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 20
    for point, leaf in zip(points[:20], leaves):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == sorted(set(leaves))


def test_prioritising_wide_branches_reduces_leaf_visits():
    points, query_vectors = np.split(
        l2_normalize(np.random.default_rng(3).normal(size=(8200, 32))), [8000]
    )
    tree = KMeansTree.fit(points, branching=16, leaf_size=16)
    target_leaves = tree.leaves_of(points[(query_vectors @ points.T).argmax(axis=1)])

    def compute_p95_visits(search_tree):
        return np.quantile(
            [
                list(search_tree.best_bins(query)).index(leaf)
                for query, leaf in zip(query_vectors, target_leaves)
            ],
            0.95,
        )

    assert compute_p95_visits(tree) < 0.7 * compute_p95_visits(
        replace(tree, leeways=0 * tree.leeways)
    )


def test_clustered_vectors_meet_out_of_sample_recall_with_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
        + rng.normal(size=(6000, 16)) / 4
    )
    vectors *= rng.uniform(0.1, 9, size=(6000, 1))
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = TreeIndex(
        embeddings_df,
        SearchSettings(
            sample_rows=2000, calibration_queries=100, leaf_size=16, branching=8
        ),
    )
    result_df = index.search(embeddings_df.filter("vec_id % 10 = 0"))
    assert check_and_compute_recall(result_df, vectors, range(0, 6000, 10)) >= 0.9
    assert (
        result_df.first().leaf_visits
        < index.rows.select("leaf").distinct().count() / 10
    )


def test_nearest_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(
        read_parquet_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.nearest_neighbours(spark, data_dir)
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        check_and_compute_recall(
            result_df,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
        )
        >= 0.9
    )


def test_duplicate_vectors_across_shards_break_ties_by_id(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            TreeIndex(embeddings_df).search(embeddings_df.filter("vec_id % 3 = 0")),
            "query_id",
            "rank",
            "vec_id",
        )
    for i, query_id in enumerate(range(0, 3000, 3)):
        assert [row[2] for row in actual[5 * i : 5 * i + 5]] == [
            vec_id for vec_id in range(0, 18, 3) if vec_id != query_id
        ][:5]


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (1, [0.0, 2.0]), (2, [-3.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    embeddings_df = with_conflicting_columns(
        make_embeddings(spark, rows), "vector leaf shard score rank query_id"
    )
    index = TreeIndex(embeddings_df)
    expected = [
        (0, 1, 1, 0.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 0, -1.0),
    ]
    assert (
        collect_sorted_rows(
            index.search(embeddings_df), "query_id", "rank", "vec_id", "score"
        )
        == expected
    )
    assert index.search(embeddings_df.limit(0)).isEmpty()
    for small_df in (embeddings_df.limit(0), embeddings_df.filter("vec_id = 0")):
        assert TreeIndex(small_df).search(small_df).isEmpty()
