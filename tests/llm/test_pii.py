"""All addresses, phone, card and account numbers in this module are synthetic test data."""

import hashlib
import random
import re

from meterproof.llm import queries
from meterproof.llm.pii import find_personal_data, redact
from tests.llm.corpora import (
    assert_runs_in_jvm,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def luhn(match):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(re.sub("[^0-9]", "", match)) <= 15,
    ),
}


def assert_base_spans_match_regex(spark, data_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in read_parquet_rows(data_dir)}
    results = queries.personal_data(spark, data_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans_by_type = {
            pii_type: [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, texts[row.doc_id])
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in BASE_PATTERNS.items()
        }
        expected_spans = ",".join(
            span for spans in spans_by_type.values() for span in spans
        )
        assert [row[f"n_{pii_type}"] for pii_type in BASE_PATTERNS] == [
            len(spans) for spans in spans_by_type.values()
        ], texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
    assert all(
        any(row[f"n_{pii_type}"] for row in results) for pii_type in BASE_PATTERNS
    )


def test_base_spans_match_regex_on_corpus(spark, corpus_dir):
    assert_base_spans_match_regex(spark, corpus_dir)


def test_base_spans_match_regex_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        *"a_@@..  -+()019",
        "255",
        "256",
        "é😀",
        "\n",
        "b.c",
        "10.0.",
        "4111111111111111",
        "+49 30 ",
        "12345",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.1.1",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(2000)
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_base_spans_match_regex(spark, str(tmp_path))


def test_redact_replaces_pii_with_placeholders(spark):
    cases = {
        "😀 é ann@mail.example.org, 10.0.0.255!": "😀 é [EMAIL], [IP]!",
        "pay 4111 1111 1111 1111 not 4111 1111 1111 1112": "pay [CARD] not 4111 1111 1111 1112",
        "GB82 WEST 1234 5698 7654 32 AND DE89370400440532013000": "[IBAN] AND [IBAN]",
        "GB83 WEST 1234 5698 7654 32": "GB83 WEST 1234 5698 7654 32",
        "+1 (202) 555-0143 4111111111111111": "[NATIONAL_PHONE] [EMBEDDED_CARD]",
        "root@10.1.2.3 and +1 (202) 555-0143": "[EMAIL] and [PHONE]",
        "Call 202-555-0143 or 202-555-0199": "Call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "sizes 202-555-0143": "sizes 202-555-0143",
        "078-05-1120 is the SSN, 666-05-1120 is no SSN": "[SSN] is the SSN, 666-05-1120 is no SSN",
        "lot 078-05-1120": "lot 078-05-1120",
        "order (202) 555-0143": "order (202) 555-0143",
        generate_text(1): generate_text(1),
        "": "",
        None: None,
    }
    assert [
        text
        for _, text in collect_sorted_rows(
            redact(make_numbered_documents(spark, cases)), "doc_id", "text"
        )
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [
        "server 10.0.0.1",
        "10.0.0.1",
        "version 10.0.0.1",
        f"server {'x' * 50} 10.0.0.1",
        "observer 10.0.0.1",
    ]
    results = (
        find_personal_data(make_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.score for span in row.spans] for row in results] == [
        [0.95],
        [0.6],
        [0.35],
        [0.6],
        [0.6],
    ]


def test_redact_handles_long_inputs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000,
        "é a@b.example " * 20_000,
    ]
    redacted_texts = [
        text
        for _, text in collect_sorted_rows(
            redact(make_numbered_documents(spark, texts)), "doc_id", "text"
        )
    ]
    assert redacted_texts == [*texts[:3], "[EMAIL].", "é [EMAIL] " * 20_000]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, "a@b.example"), (1, "a@b.example"), (None, None, None, None)]
        ),
        "spans",
    )
    assert collect_sorted_rows(redact(docs_df), "doc_id", "text", "spans") == [
        (None, None, "extra"),
        *[(1, "[EMAIL]", "extra")] * 2,
    ]
    assert sorted(len(row.spans) for row in find_personal_data(docs_df).collect()) == [
        0,
        1,
        1,
    ]
    assert redact(docs_df.limit(0)).isEmpty()


def test_redact_runs_in_jvm_without_shuffle(spark, corpus_dir):
    redacted_df = redact(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert_runs_in_jvm(redacted_df)
    assert "Exchange" not in get_physical_plan(redacted_df)
