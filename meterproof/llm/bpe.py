"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Whether a token is final depends on only a bounded amount of subsequent input (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). That bound is computed from the merge list. The encoder merges within
a window a few times that size, emits the tokens that later input cannot change, and advances the window.

A tokenizer is a JSON file in the ``tokenizers`` library format with a byte-level BPE model.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from meterproof.llm.batches import make_block_udf, to_list_array
from meterproof.llm.columns import with_struct_fields
from meterproof.llm.splitting import PreTokenizer

_IDS_PER_CHUNK = 1 << 16
_CACHED_WORDS, _LONGEST_CACHED = 160_000, 40


def compute_lookahead_bound(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    The unstable region starts at the end of the input read so far. Merges apply in order, and each can extend
    the region back over its left token if its right token can occur at the region's start. For every token,
    this tracks the maximum distance from the end at which it can start while still unstable.
    """
    max_distance: dict[str, int] = defaultdict(int)
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"the merge list makes {left + right!r} after using it, so no lookahead suffices"
            )
        used_tokens.update((left, right))
        max_distance[left] = max(max_distance[left], max_distance[right] + len(left))
        max_distance[left + right] = max(max_distance[left + right], max_distance[left])
    return max(max_distance.values(), default=0)


class Transducer:
    """Converts the symbols of one word into tokens, buffering at most ``capacity`` symbols at a time."""

    def __init__(self, merges: Sequence[tuple[str, str]], word_end: str = "") -> None:
        self.word_end = word_end
        self.lookahead = compute_lookahead_bound(merges)
        self._made = [sys.intern(left + right) for left, right in merges]
        self._ranks = {
            tuple(map(sys.intern, pair)): rank for rank, pair in enumerate(merges)
        }
        self.capacity = 2 * (self.lookahead + max(map(len, self._made), default=1))

    def _merged(self, tokens: list[str]) -> list[str]:
        """Apply the merges to ``tokens`` in place, in rank order and leftmost first."""
        get_rank = self._ranks.get
        merge_results = self._made
        no_merge_rank = len(self._made)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index] = token = merge_results[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), no_merge_rank)
        return tokens

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Consume ``symbols`` lazily and yield each token once it is stable."""
        symbol_iter = iter(symbols)
        window = list(islice(symbol_iter, self.capacity))
        while len(window) == self.capacity:
            # Exclude the last symbol, since it may turn out to be the end of the word.
            for token in self._merged(window[:-1]):
                if len(token) + self.lookahead >= len(window):
                    break
                del window[: len(token)]
                yield token
            window += islice(symbol_iter, self.capacity - len(window))
        if window:
            window[-1] += self.word_end
            yield from self._merged(window)


class _WordCache(dict):
    """Memoizes ``compute`` for short words. When full, evicts the newest entries, which tend to be the rarest."""

    def __init__(self, compute: Callable[[str], bytes], max_size: int) -> None:
        self._compute, self._limit = compute, max_size

    def __missing__(self, word: str) -> bytes:
        result = self._compute(word)
        if len(self) == self._limit:
            for _ in range(self._limit // 16):
                self.popitem()
        if len(word) <= _LONGEST_CACHED:
            self[word] = result
        return result


def _byte_symbols() -> list[str]:
    """Return the byte-to-symbol table: printable non-space bytes map to themselves, the rest to U+0100 onwards."""
    fallback_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a byte-level decoder or none": spec["decoder"] is None
        or spec["decoder"]["type"] == "ByteLevel",
        "added tokens that match literally": not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer file must have {', '.join(unmet)}")


class BpeCodec:
    """Encodes and decodes text in bounded chunks, using the JSON content of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.transducer = Transducer(merges, model.get("end_of_word_suffix") or "")
        self._splitter = PreTokenizer(spec)
        self._symbols = _byte_symbols()
        self._ids = model["vocab"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._known = _WordCache(self._encode_word, _CACHED_WORDS)
        self._lists_tokens = spec["decoder"] is None

    @cached_property
    def _listed(self) -> dict[int, bytes]:
        return {
            token_id: f" {token}".encode()
            for token, token_id in (self._ids | self._added).items()
        }

    @cached_property
    def _spelled(self) -> dict[int, bytes]:
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(self._symbols)} | {
            " ": 0x20
        }
        word_end = self.transducer.word_end

        def decode_token(token: str) -> bytes:
            ends_word = word_end and token.endswith(word_end)
            return bytes(
                map(
                    symbol_to_byte.get,
                    f"{token.removesuffix(word_end)} " if ends_word else token,
                )
            )

        id_to_bytes = {
            token_id: decode_token(token)
            for token, token_id in self._ids.items()
            if token not in self._added
        }
        return id_to_bytes | {
            token_id: token.encode() for token, token_id in self._added.items()
        }

    def _encode_word(self, word: str) -> bytes:
        tokens = self.transducer.tokens(map(self._symbols.__getitem__, word.encode()))
        return array("i", map(self._ids.__getitem__, tokens)).tobytes()

    def _encode_stretch(self, text: str, start: int, end: int) -> Iterator[bytes]:
        for words in self._splitter.words(text, start, end):
            yield b"".join(map(self._known.__getitem__, words))

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the token IDs of ``text`` in chunks, packed as 32-bit integers."""
        start = 0
        for match in self._added_pattern.finditer(text):
            yield from self._encode_stretch(text, start, match.start())
            yield array("i", [self._added[match[0]]]).tobytes()
            start = match.end()
        yield from self._encode_stretch(text, start, len(text))

    def decode(
        self, id_chunks: Iterable[Sequence[int]], readable: bool = False
    ) -> Iterator[str]:
        """Incrementally decode chunks of token IDs to text. A character may span tokens and chunks.

        The decoder buffers at most three bytes of an incomplete character. Invalid bytes become U+FFFD and
        unknown IDs are skipped. If the tokenizer file has no decoder, the output is the raw tokens separated
        by spaces; set ``readable`` to get the decoded text instead.
        """
        emit_raw_tokens = self._lists_tokens and not readable
        get_token_bytes = (self._listed if emit_raw_tokens else self._spelled).get
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        prefix_length = int(emit_raw_tokens)
        for ids in id_chunks:
            if chunk_bytes := b"".join(filter(None, map(get_token_bytes, ids))):
                yield decoder.decode(chunk_bytes[prefix_length:])
                prefix_length = 0
        yield decoder.decode(b"", final=True)


def _encode_batch(codec: BpeCodec, texts: pa.Array) -> pa.ListArray:
    packed_ids = [b"".join(codec.encode(text or "")) for text in texts.to_pylist()]
    return to_list_array(
        np.frombuffer(b"".join(packed_ids), np.int32),
        [len(ids) // 4 for ids in packed_ids],
    )


def _decode_batch(codec: BpeCodec, id_lists: pa.ListArray, readable: bool) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = [0, *np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()).tolist()]

    def iter_chunks(start: int, end: int) -> Iterator[list[int]]:
        return (
            ids[offset : min(offset + _IDS_PER_CHUNK, end)].tolist()
            for offset in range(start, end, _IDS_PER_CHUNK)
        )

    return pa.array(
        [
            "".join(codec.decode(iter_chunks(*bounds), readable))
            for bounds in pairwise(offsets)
        ],
        pa.string(),
    )


def _make_codec_udf(
    df: DataFrame,
    tokenizer_path: str,
    func: Callable[[BpeCodec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[str], Column]:
    """Create a codec UDF. The driver validates and broadcasts the tokenizer, so executors don't need the file."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    BpeCodec(tokenizer_json)
    broadcast_json, codec = df.sparkSession.sparkContext.broadcast(tokenizer_json), None

    def transduce(values: pa.Array) -> pa.Array:
        # Build one codec per task, so that the worker can reclaim its memory when the task ends.
        nonlocal codec
        codec = codec or BpeCodec(broadcast_json.value)
        return func(codec, values)

    return make_block_udf(df.sparkSession, transduce, return_type)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` by encoding each ``text`` in full. Null and empty texts produce an empty list.

    Special tokens are not inserted, but any that appear literally in the text are encoded as such. Each input
    row produces one output row, without a shuffle. An existing ``token_ids`` column is replaced.
    """
    return docs.withColumn(
        "token_ids",
        _make_codec_udf(docs, tokenizer_path, _encode_batch, "array<int>")("text"),
    )


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Add ``decoded`` by applying ``BpeCodec.decode`` to ``token_ids``. Null and empty lists decode to ``""``."""

    def decode_block(codec: BpeCodec, id_lists: pa.ListArray) -> pa.Array:
        return _decode_batch(codec, id_lists, readable)

    return df.withColumn(
        "decoded",
        _make_codec_udf(df, tokenizer_path, decode_block, "string")("token_ids"),
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Add the columns of both ``encode`` and ``decode`` in a single Python UDF pass."""
    field_names = ["token_ids", "decoded"]

    def encode_and_decode(codec: BpeCodec, texts: pa.Array) -> pa.Array:
        ids = _encode_batch(codec, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(codec, ids, readable)], field_names
        )

    round_trip_udf = _make_codec_udf(
        docs, tokenizer_path, encode_and_decode, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf("text"), field_names)
