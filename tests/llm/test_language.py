import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterproof.llm import queries
from meterproof.llm.batches import resolve_tokenizer_path
from meterproof.llm.language import (
    fit_language_model,
    identify_language,
    extract_letter_words,
)
from meterproof.llm.segmentations import Lattice, Vocabulary
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b"abab",
    b"bbbb",
]
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ak", "ol", "im"],
    "el": ["κα", "λη", "μέ"],
    "zh": ["你", "好", "世"],
}


@pytest.fixture(scope="module")
def vocabulary_path():
    return resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def build_lattice(words, vocabulary):
    return Lattice(np.array([list(word) for word in words], np.uint8), vocabulary)


@pytest.mark.parametrize("words", [[b"a"], [b" ababab", b"abbbbba", "ééaba".encode()]])
def test_lattice_sums_over_all_segmentations(words):
    lattice = build_lattice(words, Vocabulary(PIECES))
    probabilities = np.random.default_rng(0).random(len(PIECES))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in words:
        paths = [
            (path, math.prod(probabilities[path]))
            for path in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, weight / likelihoods[-1])
    scores = np.log(probabilities)[lattice.pieces]
    np.testing.assert_allclose(lattice.log_likelihoods(scores), np.log(likelihoods))
    np.testing.assert_allclose(
        np.bincount(lattice.pieces, lattice.posteriors(scores), len(PIECES)),
        expected_counts,
    )


def test_extracts_all_letter_runs_without_truncation():
    words = extract_letter_words(pa.array(["L'Été, 3x é", None, "12 ́ ?!", "a" * 130]))
    decoded_words = words.distinct.take(words.codes).to_pylist()
    assert decoded_words == ["l", "été", "x", "é", "a" * 64, "a" * 64, "aa"]
    assert words.rows.tolist() == [0, 0, 0, 0, 3, 3, 3]


def test_more_training_steps_increase_likelihood(spark, vocabulary_path):
    words = [word for word in generate_text(1, 100_000).split() if len(word) == 7]
    docs = make_numbered_documents(spark, [" ".join(words)])
    log_likelihoods = []
    for steps in (1, 3):
        model = fit_language_model(docs, vocabulary_path, steps)
        lattice = build_lattice(
            [f" {word}".encode() for word in words], model.vocabulary
        )
        log_likelihoods.append(
            lattice.log_likelihoods(model.log_probabilities[lattice.pieces]).sum()
        )
    assert log_likelihoods[0] < log_likelihoods[1]


def test_handles_edge_case_rows_and_languages_sharing_an_alphabet(
    spark, vocabulary_path
):
    rows = [
        (None, generate_text(1, 500, syllables), None, lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [
        rows[0],
        (1, None, "web", "xx"),
        (2, "123", "web", "yy"),
        (3, "unlabelled", "web", None),
    ]
    conflicting_columns = "score lang_pred word language count"
    model = fit_language_model(
        with_conflicting_columns(documents(spark, rows), conflicting_columns),
        vocabulary_path,
        steps=2,
    )
    assert model.languages == list(SYLLABLES)
    cases = {
        generate_text(2, 3, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    cases |= {None: "und", "": "und", "1 + 2 😀": "und", "你好" * 100_000: "zh"}
    cases[
        f"{generate_text(3, 20_000, SYLLABLES['aa'])} {generate_text(3, 80_000, SYLLABLES['bb'])}"
    ] = "bb"
    docs = with_conflicting_columns(
        make_numbered_documents(spark, cases), conflicting_columns
    )
    predictions = identify_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == list(cases.values())
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert identify_language(docs.limit(0), model).isEmpty()


def test_handles_tied_scores_and_empty_model(spark, vocabulary_path):
    same_text_df = documents(
        spark, [(1, "same", "web", "nn"), (2, "same", "web", "nb")]
    )
    for train_df, expected in (
        (same_text_df, ("nb", 0.5)),
        (same_text_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = identify_language(
            same_text_df, fit_language_model(train_df, vocabulary_path, steps=1)
        )
        assert (
            collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected] * 2
        )


def test_language_query_is_accurate_on_holdout_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    masked_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert (
        len(rows) == 1000
        and np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
    )
    assert "hidden" not in {row.lang_pred for row in rows}
