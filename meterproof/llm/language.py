"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language has its own probabilities for the pieces of a shared public byte-level vocabulary. A word's
likelihood is summed over all of its segmentations, so each language can favour a different one. The
probabilities are fitted by expectation maximisation (EM) on the word counts of all labelled documents.
"""

from __future__ import annotations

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
    iter_block_slices,
    make_block_udf,
    to_list_array,
    prepare_workers,
    iter_run_slices,
)
from meterproof.llm.columns import with_struct_fields
from meterproof.llm.segmentations import Lattice, Vocabulary

UNDETERMINED = "und"
# The model takes four bytes per language and piece: 100 MB at this limit, with 50,000 pieces.
MAX_LANGUAGES = 500
_MAX_WORD_LENGTH = 64
_SMOOTHING = 0.01
_MAX_LATTICE_CELLS = 100_000


def extract_letter_words(texts: pa.Array) -> Words:
    """Extract the lowercased runs of letters in each text. Runs over 64 characters are split into several words."""
    tokens = Words.of(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM]\PL*|^\pM\PL*", " "
    )
    if (pc.max(pc.binary_length(cleaned)).as_py() or 0) > _MAX_WORD_LENGTH:
        cleaned = pc.replace_substring_regex(
            cleaned, rf"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
    words = Words.of(cleaned)
    codes_by_token = to_list_array(
        words.codes, np.bincount(words.rows, minlength=len(cleaned))
    ).take(tokens.codes)
    return Words(
        words.distinct,
        codes_by_token.flatten().to_numpy(),
        tokens.rows[pc.list_parent_indices(codes_by_token).to_numpy()],
    )


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, n_scores: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield word indices and their lattice in bounded chunks. Words get a leading space, as in running text."""
    lengths = pc.binary_length(words).to_numpy()
    order = np.argsort(lengths, kind="stable")
    for run in iter_run_slices(lengths[order]):
        word_indices = order[run]
        length = int(lengths[order[run.start]])
        for chunk in iter_run_slices(
            np.arange(len(word_indices)) * length * n_scores // _MAX_LATTICE_CELLS
        ):
            packed = words.take(word_indices[chunk]).cast(pa.binary(length))
            word_bytes = np.frombuffer(
                packed.buffers()[1], np.uint8, len(packed) * length
            ).reshape(-1, length)
            yield word_indices[chunk], Lattice(
                np.insert(word_bytes, 0, ord(" "), axis=1), vocabulary
            )


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row for each piece and a column for each of the sorted ``languages``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        words = extract_letter_words(texts)
        n_languages = len(self.languages)
        if not n_languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        word_scores = np.zeros((n_languages, len(words.distinct)), np.float32)
        for word_indices, lattice in _iter_lattices(
            words.distinct, self.vocabulary, n_languages
        ):
            word_scores[:, word_indices] = lattice.log_likelihoods(
                self.log_probabilities.take(lattice.pieces, axis=0)
            ).T
        text_scores = np.stack(
            [
                np.bincount(words.rows, scores[words.codes], len(texts))
                for scores in word_scores
            ]
        )
        has_letter = np.bincount(words.rows, minlength=len(texts)) > 0
        predictions = np.array(self.languages)[text_scores.argmax(axis=0)]
        posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def _count_words(labelled: DataFrame, languages: list[str]) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for block in iter_block_slices(texts):
                    words = extract_letter_words(texts[block])
                    counts = np.bincount(words.codes, minlength=len(words.distinct))
                    language_ids = np.full(len(counts), languages.index(lang.as_py()))
                    yield pa.record_batch(
                        {
                            "language": language_ids,
                            "word": words.distinct,
                            "count": counts,
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_words, "language long, word string, count long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM step: compute the expected count of each piece, then normalise."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    n_pieces, n_languages = model.log_probabilities.shape

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(n_pieces * n_languages)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for word_indices, lattice in _iter_lattices(
                batch["word"], broadcast_model.value.vocabulary, 1
            ):
                rows = word_indices[lattice.words]
                cells = lattice.pieces * n_languages + language_ids[rows]
                posteriors = lattice.posteriors(
                    broadcast_model.value.log_probabilities.take(cells)
                )
                np.add.at(expected, cells, posteriors * counts[rows])
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "uses": expected[expected != 0]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    piece_counts = np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), n_pieces * n_languages
    )
    smoothed = piece_counts.reshape(n_pieces, n_languages) + _SMOOTHING
    return LanguageModel(
        model.vocabulary,
        model.languages,
        np.log(smoothed / smoothed.sum(axis=0), dtype=np.float32),
    )


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, steps: int = 4
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row that contains a letter and has a non-null ``lang``.

    ``vocabulary_path`` is a byte-level ``tiktoken`` rank file. Rows are not deduplicated. Word counts are
    computed once and reused for all EM ``steps``. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = Vocabulary.from_rank_file(vocabulary_path)
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    uniform_log_probs = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size), np.float32
    )
    model = LanguageModel(vocabulary, languages, uniform_log_probs)
    if languages:
        with Scratch(docs.sparkSession) as scratch:
            word_counts = scratch.keep(_count_words(labelled, languages))
            for _ in range(steps):
                model = _run_em_step(model, word_counts)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full ``text``, and its posterior probability as ``score``.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language in code-point order. Returns one row per input row without a shuffle,
    replacing any existing columns with the same names.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_cols = ["lang_pred", "score"]

    def identify(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            broadcast_model.value.identify(texts), output_cols
        )

    return with_struct_fields(
        docs,
        make_block_udf(docs.sparkSession, identify, "lang_pred string, score double")(
            "text"
        ),
        output_cols,
    )
