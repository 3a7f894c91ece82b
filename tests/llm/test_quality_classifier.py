import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterproof.frames import create_small_df
from meterproof.llm import queries
from meterproof.llm.quality_classifier import (
    fit_quality_model,
    delta_decode,
    score_quality,
    solve_svm_dual,
    delta_encode,
)
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**22)).map(sorted)))
@example([[0, 0, 65_534], [], [65_535, 131_070, 196_606]])
def test_delta_encoding_round_trip(rows):
    assert (
        delta_decode(delta_encode(pa.array(rows, pa.list_(pa.int32())))).to_pylist()
        == rows
    )


def test_svm_solver_reaches_grid_search_minimum_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 2))
    labels = np.sign(features @ [1, -0.5] + 0.3 + rng.normal(scale=0.5, size=60))
    weights = solve_svm_dual(
        np.repeat(np.arange(60), 2),
        np.tile([0, 1], 60),
        features.ravel(),
        labels,
        cost=0.5,
    )

    def compute_loss(candidates):
        margins = labels * (candidates @ np.c_[features, np.ones(60)].T)
        return (candidates**2).sum(axis=-1) / 2 + 0.5 * np.maximum(
            1 - margins, 0
        ).sum(axis=-1)

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert compute_loss(weights[[0, 1, -1]]) <= 1.005 * compute_loss(grid).min()


@pytest.mark.parametrize("features_per_shard", [10**6, 4000])
def test_model_learns_word_order_with_single_or_multiple_shards(
    spark, features_per_shard
):
    phrases = ["not good but bad", "not bad but good"]
    docs_df = make_numbered_documents(
        spark,
        [
            f"{generate_text(doc_id, 15, 'ab')} {phrases[doc_id % 2]}"
            for doc_id in range(600)
        ],
    )
    model = fit_quality_model(
        docs_df,
        make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(400)]),
        1.0,
        features_per_shard,
    )
    held_out_df = score_quality(docs_df.filter("doc_id >= 400"), model)
    assert held_out_df.filter("predicted != doc_id % 2").count() <= 2


def test_max_labels_samples_by_lowest_doc_id_hash(spark):
    docs_df = make_numbered_documents(
        spark,
        [
            f"{generate_text(doc_id, 15)} {('poor', 'fine')[doc_id % 2]}"
            for doc_id in range(600)
        ],
    )
    labels_df = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(600)])
    capped_model = fit_quality_model(docs_df, labels_df.repartition(5), max_labels=200)
    expected_model = fit_quality_model(
        docs_df,
        labels_df.orderBy(F.shiftrightunsigned(F.xxhash64("doc_id"), 1)).limit(200),
    )
    np.testing.assert_allclose(capped_model.weights, expected_model.weights)
    uncapped_model = fit_quality_model(docs_df, labels_df, max_labels=None)
    assert np.count_nonzero(uncapped_model.ratios) > 2 * np.count_nonzero(
        capped_model.ratios
    )
    assert (
        score_quality(docs_df, capped_model).filter("predicted != doc_id % 2").isEmpty()
    )


def test_query_has_high_held_out_recall_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, corpus_dir)
    labeled_scores_df = scores_df.join(labels_df, "doc_id")
    recall_df = (
        labeled_scores_df.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
    )
    assert scores_df.count() == 1000 and [
        recall > 0.9 for _, recall in recall_df.collect()
    ] == [True, True]

    flipped_labels_df = labeled_scores_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) as quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{corpus_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    np.testing.assert_allclose(
        collect_sorted_rows(rescored_df, "doc_id", "score"),
        collect_sorted_rows(scores_df, "doc_id", "score"),
    )


@pytest.mark.parametrize(
    ("known", "predicted"),
    [([], 1), ([(1, None), (None, 0), (2, 7)], 1), ([(1, 0), (1, 1)], 0)],
)
def test_scores_edge_case_rows_with_single_class_or_no_labels(spark, known, predicted):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, ""),
        (3, None),
        (None, generate_text(1, 100_000), None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score predicted label quality present draw"
    )
    model = fit_quality_model(docs_df, make_labels(spark, known))
    scored_rows = collect_sorted_rows(
        score_quality(docs_df, model), "predicted", "score"
    )
    assert len(scored_rows) == 5 and all(
        row == (1, 0.5) if predicted else row < (0, 0.5) for row in scored_rows
    )
    assert score_quality(docs_df.limit(0), model).isEmpty()
