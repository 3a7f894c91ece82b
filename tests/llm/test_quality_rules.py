import random
import re
from collections import Counter

import pytest

from meterproof.frames import create_small_df
from meterproof.llm import queries
from meterproof.llm.quality_rules import (
    COUNT_COLUMNS,
    check_rules,
    extract_domain,
    fit_prior,
    evaluate_hosts,
    add_verdicts,
    filter_by_quality,
)
from tests.llm.corpora import (
    assert_matches_statement,
    assert_runs_in_jvm,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings


def compute_reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_crawl_rows(host_counts):
    """Build document rows from a mapping of host to (valid count, too-short count)."""
    doc_specs = [
        (host, i < n_valid)
        for host, (n_valid, n_short) in host_counts.items()
        for i in range(n_valid + n_short)
    ]
    return [
        (doc_id, generate_text(doc_id, 60 if is_valid else 5), host)
        for doc_id, (host, is_valid) in enumerate(doc_specs)
    ]


HOSTS = {f"site{n}": (18 + n % 3, 2 - n % 3) for n in range(20)} | {
    "spam": (4, 36),
    "tiny": (1, 2),
    None: (2, 30),
}


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "é😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        " ",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\nx\r\nx\n\n\n",
        generate_text(1, 150_000),
    ]
    texts += [
        "go " * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(300)),
    ]
    actual = collect_sorted_rows(
        check_rules(make_numbered_documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_fails_just_past_its_threshold(spark):
    repeated_text = f"{generate_text(1, 25)} {generate_text(1, 25)}"
    cases = [
        (generate_text(2, 50), False, False),
        (generate_text(2, 49), True, True),
        (f"{repeated_text} {generate_text(2, 50)}", False, False),
        (f"{repeated_text} {generate_text(2, 49)}", True, True),
        (generate_text(2, 50) + "#" * 5, False, False),
        (generate_text(2, 50) + "#" * 6, False, True),
        (
            "\n".join(f"{generate_text(n, 20)}\nmore\nless" for n in range(5)),
            False,
            True,
        ),
        (generate_text(2, 50) + "x" * 1000, False, True),
        (None, True, True),
    ]
    actual = collect_sorted_rows(
        check_rules(make_numbered_documents(spark, [case[0] for case in cases])),
        "doc_id",
        "base_failed",
        "failed",
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]


def test_rule_violations_are_listed_per_document_and_counted_per_host(spark):
    cases = [
        (generate_text(2), "a", []),
        (None, "a", ["too_short"]),
        (
            "#\n" * 9,
            "a",
            [
                "too_short",
                "repeated_phrases",
                "many_symbols",
                "repeated_lines",
                "odd_word_length",
            ],
        ),
        (generate_text(2) + "#" * 9, "b", ["many_symbols"]),
    ]
    docs_df = documents(
        spark, [(doc_id, text, host) for doc_id, (text, host, _) in enumerate(cases)]
    )
    checked_df = check_rules(with_conflicting_columns(docs_df, "broken_rules"))
    assert collect_sorted_rows(checked_df, "doc_id", "broken_rules") == [
        (doc_id, case[2]) for doc_id, case in enumerate(cases)
    ]
    host_stats = collect_sorted_rows(
        evaluate_hosts(checked_df),
        "host",
        "n_failed",
        "n_too_short",
        "n_many_symbols",
        "n_repeated_lines",
    )
    assert host_stats == [("a", 2, 2, 1, 1), ("b", 1, 0, 1, 0)]


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(3)
    host_params = [(rng.randint(5, 60), rng.betavariate(3, 12)) for _ in range(4000)]
    host_counts = [
        (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        for n_docs, failure_rate in host_params
    ]
    prior = fit_prior(create_small_df(spark, host_counts, "n_docs long, n_failed long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_drops_valid_documents_from_spam_host_but_not_small_host(
    spark, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        checked_df = check_rules(documents(spark, make_crawl_rows(HOSTS)))
        failure_rates = dict(
            collect_sorted_rows(evaluate_hosts(checked_df), "host", "host_rate")
        )
        retained_counts = Counter(
            source
            for (source,) in collect_sorted_rows(
                add_verdicts(checked_df).filter("kept"), "source"
            )
        )
    assert failure_rates["tiny"] < 0.5 < failure_rates["spam"] < 0.9
    assert retained_counts == {
        host: n_valid for host, (n_valid, _) in HOSTS.items() if host != "spam"
    }


def test_keeps_valid_documents_when_hosts_have_equally_high_failure_rates(spark):
    assert (
        filter_by_quality(
            documents(spark, make_crawl_rows({"one": (3, 9), "two": (3, 9)}))
        ).count()
        == 6
    )


def test_hosts_can_be_extracted_from_urls(spark):
    urls = [
        "https://WWW.Spam.example/a?b",
        "http://spam.example:80/",
        "not a url",
        None,
    ]
    hosts_df = create_small_df(spark, enumerate(urls), "at long, url string").select(
        "at", extract_domain("url")
    )
    assert [host for _, host in collect_sorted_rows(hosts_df)] == [
        "spam.example",
        "spam.example",
        None,
        None,
    ]
    rows = [
        (doc_id, text, f"https://{host}.example/{doc_id}")
        for doc_id, text, host in make_crawl_rows(HOSTS)
        if host
    ]
    filtered_df = filter_by_quality(documents(spark, rows), extract_domain("source"))
    assert (
        filtered_df.filter("source like '%spam%'").isEmpty()
        and not filtered_df.isEmpty()
    )


def test_filter_preserves_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2), None, None),
    ]
    column_names = "kept failed host row document n_words host_rejected salt"
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (1, "short"), (2, None)]), column_names
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, valid_rows), column_names)
    )
    assert add_verdicts(check_rules(docs_df)).filter("kept").count() == 3
    assert filter_by_quality(docs_df.limit(0)).isEmpty()


def test_filter_runs_in_jvm_and_computes_counts_once(spark, corpus_dir):
    filtered_df = filter_by_quality(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    assert_runs_in_jvm(filtered_df)
    assert get_physical_plan(filtered_df).count("flatten(") == 1


def test_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    documents(spark, [*make_crawl_rows(HOSTS), (-1, None), (-2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (corpus_dir, str(tmp_path)):
        assert_matches_statement(
            queries.quality_verdicts(spark, data_dir), "quality_verdicts", data_dir
        )
