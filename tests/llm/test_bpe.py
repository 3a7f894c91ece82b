import hashlib
import itertools
import json
import random
from array import array
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterproof.frames import create_small_df
from meterproof.llm import bpe, queries
from meterproof.llm.batches import resolve_tokenizer_path
from meterproof.llm.bpe import BpeCodec, Transducer, compute_lookahead_bound
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *" \n\t\x1c\x85\xa0 '",
    "'S",
    "'re",
    "<|endoftext|>",
    "<|startoftext|>",
    "ΟΔΟΣ",
    "İ",
    "é",
    "́",
    "12",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, BYTE_LEVEL_TOKENIZER_FILE])
def pair(request):
    path = resolve_tokenizer_path(request.param)
    return BpeCodec(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_tokenizers_agree(pair, text):
    codec, reference = pair
    ids = reference.encode(text, add_special_tokens=False).ids
    assert array("i", b"".join(codec.encode(text))).tolist() == ids
    assert "".join(codec.decode([token_id] for token_id in ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_STRINGS)
        | st.text(max_size=6)
        | st.text("abet ", max_size=9)
    ).map("".join)
)
def test_codec_matches_reference_on_arbitrary_text(pair, text):
    assert_tokenizers_agree(pair, text)


def test_unicode_splitting_and_normalisation_match_reference(pair):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, 0x34000, 37),
    ]
    assert_tokenizers_agree(
        pair,
        " ".join(
            f"A{chr(code_point)}\u0323\u0301{chr(code_point)}1"
            for code_point in code_points
        ),
    )


def test_codec_handles_words_and_texts_longer_than_window(pair):
    long_words = [
        "a" * 20_001,
        generate_text(1, 4000).replace(" ", ""),
        "😀漢" * 2000,
        "!?" * 3000 + " " * 3000,
    ]
    for text in [*long_words, generate_text(2, 30_000)]:
        assert_tokenizers_agree(pair, text)


def test_decode_matches_reference_on_random_ids(pair):
    (codec, reference), rng = pair, random.Random(1)
    ids = [rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(5000)]
    assert "".join(codec.decode([token_id] for token_id in ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


def apply_merges_sequentially(merges, word):
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_input_beyond_lookahead_does_not_change_tokens(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            tokens, weights=[1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    word = "".join(rng.choices("abc", k=400))
    expected = apply_merges_sequentially(merges, word)
    lookahead = compute_lookahead_bound(merges)
    assert list(Transducer(merges).tokens(word)) == expected
    for prefix_len in range(1, 120):
        prefix_tokens = apply_merges_sequentially(merges, word[:prefix_len])
        n_stable = sum(
            end + lookahead <= prefix_len
            for end in itertools.accumulate(map(len, prefix_tokens))
        )
        assert prefix_tokens[:n_stable] == expected[:n_stable]


def test_lookahead_bound_equals_merge_chain_length():
    merges = [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        apply_merges_sequentially(merges, "abcde")[0]
        != apply_merges_sequentially(merges, "abcdef")[0]
    )
    assert compute_lookahead_bound(merges) == 5


def test_transducer_streams_tokens_from_unbounded_input():
    tokens = Transducer([("a", "b"), ("ab", "ab")]).tokens(itertools.cycle("ab"))
    assert set(itertools.islice(tokens, 1000)) == {"abab"}


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(ValueError, match="after using it"):
        compute_lookahead_bound([("ab", "a"), ("a", "b")])
    spec = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)).read_text(
            encoding="utf-8"
        )
    )
    with pytest.raises(ValueError, match="within words"):
        BpeCodec(json.dumps(spec | {"normalizer": {"type": "Prepend", "prepend": "_"}}))


def test_edge_case_rows_round_trip_exactly(spark):
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)
    texts = [None, "", " Grüße\r\n😀 ", " Grüße\r\n😀 ", generate_text(1, 100_000)]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None) for text in texts]), "token_ids decoded"
    )
    decoded_df = bpe.decode(bpe.encode(docs, path), path)
    assert collect_sorted_rows(decoded_df, "decoded") == sorted(
        (text or "",) for text in texts
    )
    assert bpe.round_trip(docs.limit(0), path).isEmpty()
    token_ids_df = create_small_df(
        spark, [(None,), ([],), ([None, 64, -1],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(token_ids_df, path), "decoded") == [
        ("",),
        ("",),
        ("a",),
    ]


def test_readable_mode_decodes_end_of_word_markers_as_spaces(spark):
    docs = documents(spark, [(1, "Größe  IST 😀")])
    decoded_df = bpe.round_trip(
        docs, resolve_tokenizer_path(queries.TOKENIZER), readable=True
    )
    assert collect_sorted_rows(decoded_df, "decoded") == [("größe ist 😀 ",)]


def test_token_digests_query_matches_reference(spark, corpus_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))

    def compute_digests(row):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert collect_sorted_rows(queries.token_digests(spark, corpus_dir)) == sorted(
        map(compute_digests, read_parquet_rows(corpus_dir))
    )
