import random
import re
import textwrap
from itertools import pairwise

import pytest

from meterproof.llm import queries
from meterproof.llm.licence_templates import TEMPLATES, LicenceTemplate
from meterproof.llm.licences import scan_licences
from tests.llm.corpora import (
    assert_runs_in_jvm,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def extract_terms(text):
    return re.findall("[a-z0-9]+", text.lower())


def dice_coefficient(left_words, right_words):
    left_bigrams = set(pairwise(left_words))
    right_bigrams = set(pairwise(right_words))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def get_longest_template(licence):
    return max(
        (template.text for template in TEMPLATES if template.licence == licence),
        key=len,
    )


@pytest.mark.parametrize("min_percent", [50, 80])
def test_pruned_scan_matches_brute_force(spark, min_percent):
    rng = random.Random(1)
    tokenized_templates = [extract_terms(template.text) for template in TEMPLATES]

    def perturb_template(text):
        """Return a synthetic variant of a template with words randomly dropped and appended."""
        words = [
            word for word in re.findall("[A-Za-z0-9]+", text) if rng.random() > 0.1
        ]
        return " ".join([*words, generate_text(0, rng.randint(0, len(words) // 2))])

    def compute_best_score(text):
        words = extract_terms(text)
        full_text_scores = [
            dice_coefficient(words, template_words)
            for template_words in tokenized_templates
        ]
        window_scores = [
            dice_coefficient(words[i : i + len(template_words)], template_words)
            for template_words in tokenized_templates
            for i in range(len(words))
            if words[i : i + 2] == template_words[:2]
        ]
        best_score = max(
            full_text_scores + [score for score in window_scores if score >= 0.9]
        )
        return best_score if best_score >= min_percent / 100 else None

    texts = [
        perturb_template(template.text) for template in TEMPLATES for _ in range(3)
    ]
    actual = collect_sorted_rows(
        scan_licences(make_numbered_documents(spark, texts), min_percent),
        "doc_id",
        "dice",
    )
    assert (
        actual == list(enumerate(map(compute_best_score, texts)))
        and len({score for _, score in actual}) > 20
    )


def test_each_template_matches_its_own_licence(spark):
    scanned_df = scan_licences(
        make_numbered_documents(spark, [template.text for template in TEMPLATES])
    )
    expected = [
        (doc_id, template.licence, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]
    assert collect_sorted_rows(scanned_df, "doc_id", "licence", "dice") == expected


def test_detects_licences_embedded_in_text(spark):
    comment = textwrap.indent(
        f"A tool.\n\n{get_longest_template('GPL-3.0')}\n\n", "# ", lambda _: True
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2026 Someone\n\n{get_longest_template('MIT')}": (
            ["MIT"],
            "permissive",
        ),
        comment + generate_text(1, 500): (["GPL-3.0"], "copyleft"),
        f"{generate_text(1, 100_000)}. RELEASED under the  mit licence! {generate_text(2)}": (
            ["MIT"],
            "permissive",
        ),
        f"Licensed under CC BY 4.0.\n{generate_text(1)}\n© 2026 Someone. All rights reserved.": (
            ["All-Rights-Reserved", "CC-BY-4.0"],
            "proprietary",
        ),
        "The driving license was released under the condition that all rights are respected.": (
            [],
            None,
        ),
    }
    scanned_df = (
        scan_licences(make_numbered_documents(spark, cases))
        .orderBy("doc_id")
        .select("licences.licence", "strictest_family")
    )
    assert list(map(tuple, scanned_df.collect())) == list(cases.values())


def test_detects_notices_embedded_in_sentences(spark):
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details": [
            "MIT"
        ],
        "Copyright 2026 Someone and others, all rights reserved": [
            "All-Rights-Reserved"
        ],
        "The photo by Someone (licensed under CC BY-NC-SA 4.0) shows the old harbour at dawn": [
            "CC-BY-NC-SA-4.0"
        ],
        f"{generate_text(1, 300)} {get_longest_template('BSD-3-Clause')} {generate_text(2, 300)}": [
            "BSD-3-Clause"
        ],
        f"{generate_text(1)} this work is licensed under the terms that its buyer has agreed to {generate_text(2)}": [],
        f"{generate_text(1)} released under the Imaginary License {generate_text(2)} licensed": [],
    }
    scanned_df = (
        scan_licences(make_numbered_documents(spark, cases))
        .orderBy("doc_id")
        .select("licences.licence")
    )
    assert [row.licence for row in scanned_df.collect()] == list(cases.values())


def test_tie_break_prefers_stricter_licence(spark):
    custom_templates = [
        LicenceTemplate("Open", "permissive", "use as agreed"),
        LicenceTemplate("Closed", "proprietary", "Use as agreed."),
    ]
    assert collect_sorted_rows(
        scan_licences(
            make_numbered_documents(spark, ["use as agreed"]),
            templates=custom_templates,
        ),
        "licence",
    ) == [("Closed",)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, ""),
        (2, "license"),
        *[(3, "All rights reserved")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "licences licence dice strictest_family"
    )
    assert collect_sorted_rows(scan_licences(docs), "doc_id", "dice") == [
        (None, None),
        (1, None),
        (2, None),
        (3, 1.0),
        (3, 1.0),
    ]
    assert scan_licences(docs.limit(0)).isEmpty()


def test_licence_query_finds_all_notices_and_runs_in_jvm(spark, corpus_dir):
    expected = [
        (row["doc_id"], bool(re.search("(?i)licens|rights res", row["text"])))
        for row in read_parquet_rows(corpus_dir)
    ]
    licences_df = queries.document_licences(spark, corpus_dir)
    assert collect_sorted_rows(
        licences_df.selectExpr("doc_id", "licence is not null")
    ) == sorted(expected)
    assert_runs_in_jvm(licences_df)
    assert "Exchange" not in get_physical_plan(
        scan_licences(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
