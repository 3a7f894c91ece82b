import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterproof.llm import mixing, queries
from meterproof.llm.mixing import plan_mix
from tests.llm.corpora import assert_runs_in_jvm, documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, settings


def make_corpus(spark, docs_per_source):
    rng = random.Random(2)
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return documents(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 40), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def compute_expected_targets(sizes):
    """Compute targets for weights 5, 2, 1 by repeatedly capping over-allocated sources and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(report_df):
    aggregates = F.sum("size"), F.max("size"), F.sum("taken")
    source_stats = (
        report_df.groupBy("source", "source_size", "target").agg(*aggregates).collect()
    )
    targets = compute_expected_targets(
        {row.source: row.source_size for row in source_stats}
    )
    for (
        source,
        source_size,
        target,
        total_size,
        max_doc_size,
        sampled_size,
    ) in source_stats:
        assert (
            source_size == total_size
            and target == pytest.approx(targets[source])
            and abs(sampled_size - target) < max_doc_size
        )
    assert report_df.filter("taken not in (0, size, 2 * size)").isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_source_meets_target_within_tolerance(spark, broadcast_limit):
    docs = make_corpus(
        spark,
        {
            "Z": 5,
            "a": 400,
            "b": 300,
            "~": 90,
            "é": 1,
            "￿": 50,
            "😀": 200,
            "": 20,
            None: 100,
        },
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_meets_targets(plan_mix(docs, (5, 2, 1)).report())


def test_source_mix_query_reports_every_document(spark, corpus_dir):
    report_df = queries.source_mix(spark, corpus_dir)
    assert (
        report_df.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
        and report_df.count() == 1000
    )
    assert_meets_targets(report_df)
    assert_runs_in_jvm(report_df)


def test_schedule_uses_weighted_fair_queueing_up_to_budget(spark):
    docs = make_corpus(spark, {"a": 600, "b": 600, "c": 600})
    mix = plan_mix(docs, {"a": 3, "b": 1}, budget_share=0.8)
    schedule = mix.schedule.orderBy("finish", "queue").collect()
    targets = dict(collect_sorted_rows(mix.sources, "queue", "target"))
    end_offsets = list(accumulate(row.size for row in schedule))
    assert [row.word_offset + row.size for row in schedule] == end_offsets
    assert 0 <= sum(targets.values()) - end_offsets[-1] < 40
    words_by_queue = Counter()
    for row in schedule:
        words_by_queue[row.queue] += row.size
        assert row.finish == pytest.approx(
            words_by_queue[row.queue] / targets[row.queue]
        )
        assert (
            abs(words_by_queue["=a"] / 3 - words_by_queue["=b"]) <= 40
            and not words_by_queue["=c"]
        )
    assert [row.doc_id for row in mix.apply(docs).collect()] == [
        row.identity.doc_id for row in schedule
    ]


def test_output_files_follow_schedule_order_with_balanced_word_counts(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(mixing, "_MIN_WORDS_PER_PART", 100)
    docs = make_corpus(spark, {"a": 600, "b": 200})
    mix = plan_mix(docs, (2, 1))
    mixed_df = mix.apply(docs)
    mixed_df.write.parquet(str(tmp_path / "mix"))
    partitions = [
        pq.read_table(file).to_pylist()
        for file in sorted((tmp_path / "mix").glob("part-*"))
    ]
    scheduled_ids = [
        doc_id
        for _, doc_id in collect_sorted_rows(
            mix.schedule, "word_offset", "identity.doc_id"
        )
    ]
    assert [
        row["doc_id"] for partition in partitions for row in partition
    ] == scheduled_ids
    word_counts = [
        sum(len(row["text"].split()) for row in partition) for partition in partitions
    ]
    assert word_counts == pytest.approx([mix.budget / 4] * 4, abs=80)
    assert "rangepartitioning" not in get_physical_plan(mixed_df)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": 100, "b": 100})
    baseline = collect_sorted_rows(plan_mix(docs, (1,)).schedule)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_rows(plan_mix(docs.repartition(5), (1,)).schedule)
            == baseline
        )
    assert collect_sorted_rows(plan_mix(docs, (1,), seed=1).schedule) != baseline


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c d", "s"),
        (None, "e " * 200_000, None),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size identity queue document target word_offset range"
    )
    mix = plan_mix(docs, (1,), budget_share=2)
    expected = [(None, 200_000, 400_000), (1, 2, 4), (1, 2, 4), (2, 0, 0), (3, 0, 0)]
    assert collect_sorted_rows(mix.report(), "doc_id", "size", "taken") == expected
    assert collect_sorted_rows(mix.apply(docs)) == [
        row
        for row in collect_sorted_rows(docs.filter("n_chars > 0").distinct())
        for _ in "12"
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(docs, (5, 2, 1))
    assert (
        collect_sorted_rows(mix.report(), "target", "taken") == [(0.0, 0)] * len(rows)
        and mix.apply(docs).isEmpty()
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), (1, -1))
