import random
from collections import Counter
from itertools import combinations

import pytest

from meterproof.llm import jaccard, queries, shingles
from meterproof.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    assert_matches_statement,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def verified(monkeypatch):
    """Count how many times each candidate pair is verified."""
    counts = Counter()
    original_verify = jaccard._verified

    def count_and_verify(pairs, *args):
        counts.update(map(frozenset, collect_sorted_rows(pairs)))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    return counts


def get_shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs_brute_force(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    return {
        (i, j): len(shingle_sets[i] & shingle_sets[j])
        / len(shingle_sets[i] | shingle_sets[j])
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= similarity.percent * len(shingle_sets[i] | shingle_sets[j])
    }


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate clusters of successively edited texts, many near the threshold. Half the clusters share boilerplate."""
    rng = random.Random(seed)
    boilerplate = generate_text(99, 12)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "a  B",
        "b a",
        "a b c d e",
        "a b c d",
        "x " * 9,
        "x " * 7,
    ]
    for cluster_id in range(14):
        members = [
            generate_text(cluster_id, rng.choice([9, 20, 60, 150, 900]))
            + f" {boilerplate}" * (cluster_id % 2)
        ]
        for _ in range(rng.randint(1, 25)):
            members.append(
                apply_random_edits(
                    rng.choice(members), rng, rng.randint(0, 1 + len(members[0]) // 300)
                )
            )
        texts += members
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(1, 50), SimilarityConfig(3, 90)]
)
def test_similarity_join_matches_brute_force_on_distinct_sets(spark, similarity):
    texts = generate_near_duplicates(similarity.width)
    edges_df, members_df = find_similar_pairs(
        make_numbered_documents(spark, texts), similarity
    )
    canonical_ids = dict(collect_sorted_rows(members_df))
    expected = find_similar_pairs_brute_force(texts, similarity)
    assert all(
        (canonical_ids[left] == canonical_ids[right]) == (score == 1)
        for (left, right), score in expected.items()
    )
    canonical_pairs = {
        pair: score
        for pair, score in expected.items()
        if set(pair) <= set(canonical_ids.values())
    }
    assert collect_sorted_rows(edges_df) == sorted(
        (*pair, score) for pair, score in canonical_pairs.items()
    )
    assert len(canonical_pairs) > 50


@pytest.mark.parametrize(
    ("seed", "broadcast_limit", "pairs_per_posting"), [(1, "10m", 256), (2, "-1", 0)]
)
def test_duplicate_groups_match_connected_components(
    spark, monkeypatch, seed, broadcast_limit, pairs_per_posting
):
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", pairs_per_posting)
    texts = generate_near_duplicates(seed)
    component_ids = list(range(len(texts)))
    for pair in find_similar_pairs_brute_force(texts, SimilarityConfig()):
        min_label, max_label = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_sorted_rows(
            find_duplicate_groups(make_numbered_documents(spark, texts)),
            "doc_id",
            "n_shingles",
            "component_id",
        )
    assert actual == [
        (doc_id, len(get_shingles(text)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(1, 105).split()
    long_text = generate_text(2, 120_000)
    texts = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[26:]),
        long_text,
        f"x {long_text}",
        long_text[:400_000],
    ]
    groups = collect_sorted_rows(
        find_duplicate_groups(make_numbered_documents(spark, texts)),
        "doc_id",
        "component_id",
    )
    assert [component_id for _, component_id in groups] == [0, 0, 2, 3, 3, 5]


def test_large_duplicate_group_avoids_all_pairs_verification(spark, verified):
    rng = random.Random(4)
    texts = [
        f"{apply_random_edits(generate_text(1, 200), rng, 2)} tail{i}"
        for i in range(900)
    ]
    assert collect_sorted_rows(
        find_duplicate_groups(make_numbered_documents(spark, texts))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert len(verified) < 3 * len(texts) and max(verified.values()) == 1


def test_false_positive_candidate_pair_is_verified_once(spark, verified):
    prefix = generate_text(1, 5000)
    suffixes = [generate_text(2, 1000), generate_text(3, 1000)]
    texts = [f"{prefix} {suffix}" for suffix in suffixes]
    texts += [f"{suffix} tail{i}" for suffix in suffixes for i in range(3)]
    groups = collect_sorted_rows(
        find_duplicate_groups(make_numbered_documents(spark, texts)), "component_id"
    )
    assert (
        groups == list(zip([0, 1, 2, 2, 2, 5, 5, 5]))
        and verified[frozenset({0, 1})] == 1
    )


@pytest.mark.parametrize("bytes_per_bucket", [8 << 20, 500])
def test_set_stats_count_shared_shingles(spark, monkeypatch, bytes_per_bucket):
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_BUCKET", bytes_per_bucket)
    shingle_sets = [get_shingles(text) for text in generate_near_duplicates(7)]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    stats_df = shingles.compute_set_stats(
        make_numbered_documents(spark, generate_near_duplicates(7)).select(
            "doc_id", "text"
        ),
        5,
    )
    expected = [
        (i, len(shingle_set), sum(doc_freq[shingle] > 1 for shingle in shingle_set))
        for i, shingle_set in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(stats_df, "doc_id", "size", "n_shared") == expected


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    expected_rows = [
        (-5, generate_text(1)),
        (3, generate_text(2)),
        (4, generate_text(3), None, None),
        (6, None),
        (7, None),
        (None, generate_text(1)),
    ]
    duplicate_rows = [
        (1, generate_text(1).upper()),
        (2, generate_text(1) + " more"),
        (3, generate_text(2)),
        (4, "a shorter text"),
        (6, None),
    ]
    conflicting_columns = "size digest shingles wanted document component_id group"
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, expected_rows + duplicate_rows), conflicting_columns
        )
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, expected_rows), conflicting_columns)
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_statement(
        queries.near_duplicates(spark, corpus_dir), "near_duplicates", corpus_dir
    )
