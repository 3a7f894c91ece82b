"""Text normalisation and BPE pre-tokenization, as configured by a tokenizer file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property, partial

import regex
from tokenizers import Tokenizer

_CHARS_PER_CHUNK = 1 << 16
# The built-in split pattern of the ByteLevel pre-tokenizer, which tokenizer files do not store.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Python treats four separator control characters as whitespace; Unicode and the tokenizer files don't.
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Word ends are safe split points: no normalisation or token spans a word and the whitespace after it.
_SPACED_WORD = re.compile(f"{_SPACE}*{_INK}+|{_SPACE}+")
_WORD_END = re.compile(f"(?<={_INK}){_SPACE}")


@cache
def _recent_unicode_pattern() -> re.Pattern:
    """Return a regex for characters added or changed since Unicode 3.2, which libraries may handle differently."""
    old_category = unicodedata.ucd_3_2_0.category
    current_category = unicodedata.category
    stable_chars = (
        char
        for char in map(chr, range(0x10000))
        if old_category(char) == current_category(char) != "Cn"
    )
    return re.compile(f"[^{re.escape(''.join(stable_chars))}]")


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizer lowercases each character independently, so sigma never takes its word-final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if step == _COLLAPSE_SPACES:
        return partial(re.compile(f"{_SPACE}(?:{_SPACE}+|(?<! ))").sub, " ")
    raise ValueError(
        f"only normalisers that act within words can be streamed, not {step}"
    )


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        f"the tokenizer must split by one pattern into byte-level words, not by {steps}"
    )


class PreTokenizer:
    """Applies the normalisation and pre-tokenization steps that precede BPE merges in a tokenizer file."""

    def __init__(self, spec: dict) -> None:
        self._front = {stage: spec[stage] for stage in ("normalizer", "pre_tokenizer")}
        self._normalisers = list(
            map(_build_normaliser, _steps(spec["normalizer"], "normalizers"))
        )
        self._pattern = regex.compile(
            _word_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(
                self._front | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )

    def _split(self, text: str) -> list[str]:
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pattern.findall(text, concurrent=False)

    def _split_recent(self, word: str) -> list[str]:
        """Split a word, deferring to the reference ``tokenizers`` library if it has recent Unicode characters."""
        if not _recent_unicode_pattern().search(word):
            return self._split(word)
        normalised = (
            self._library.normalizer.normalize_str(word) if self._normalisers else word
        )
        return [
            normalised[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]

    def words(self, text: str, start: int, end: int) -> Iterator[list[str]]:
        """Yield the normalised words of ``text[start:end]`` in batches of several thousand."""
        while start < end:
            boundary = _WORD_END.search(text, start + _CHARS_PER_CHUNK, end)
            chunk = text[start : boundary.start() if boundary else end]
            if _recent_unicode_pattern().search(chunk):
                yield [
                    part
                    for word in _SPACED_WORD.findall(chunk)
                    for part in self._split_recent(word)
                ]
            else:
                yield self._split(chunk)
            start += len(chunk)
