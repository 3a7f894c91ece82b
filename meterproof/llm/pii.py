"""PII detection and redaction using only built-in DataFrame functions, with no shuffle.

A regex finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and context
keywords raise or lower their confidence score. The patterns use possessive quantifiers and only start where
a match is possible, so long runs of letters or digits are scanned in linear time without a stack overflow.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.llm.columns import let, extract_matches, coalesce_text, prefix_scan

_CONTEXT_CHARS = 40
# Number of context segments (matches and gaps) on each side, so one keyword can apply to a short list.
_CONTEXT_SEGMENTS = 5
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.25
# Keywords suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CUES = "version|serial|order|invoice|isbn|sku|tracking|part|build"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(span: Column) -> Column:
    """Return whether the span has 13 to 19 digits and a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def validate_digits(digits: Column) -> Column:
        digit_values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
        checksum = F.aggregate(digit_values, F.lit(0), lambda acc, value: acc + value)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(span), validate_digits)


def passes_mod_97(span: Column) -> Column:
    """Validate an IBAN checksum: with the first four characters moved to the end and A as 10, mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_valid_ipv4(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_length(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(9, 15)


def _is_issuable_ssn(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|-0000$")


# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(alternatives)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    A ``pattern`` match that passes the ``confirm`` validator starts at ``score`` and is boosted if a keyword
    from ``cues`` is nearby. Spans of a ``base`` kind are reported regardless of score. Texts that don't
    contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[Column], Column] = F.isnotnull
    base: bool = False
    needs: str = ""


_CARD_CUES = (
    "cards?|credit|debit|visa|mastercard|amex|payment|kreditkarte|carte|tarjeta"
)
_PHONE_CUES = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        cues="e-?mail|mail|contact|write|courriel|correo",
        base=True,
        needs="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        cues="ip|address|host|server|client|login",
        confirm=_is_valid_ipv4,
        base=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        cues=_CARD_CUES,
        confirm=passes_luhn,
        base=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        cues=_PHONE_CUES,
        confirm=_is_phone_length,
        base=True,
        needs="+",
    ),
    # A card number directly adjacent to other digits, such as its expiry date.
    Recogniser(
        "embedded_card",
        r"[2-6](?<![0-9]{2})[0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})(?![0-9])",
        score=0.5,
        cues=_CARD_CUES,
        confirm=passes_luhn,
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        score=0.8,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
        confirm=passes_mod_97,
    ),
    Recogniser(
        "local_phone",
        r"[0-9](?<![0-9.-][0-9])[0-9]{2,4}[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![.-]?[0-9])",
        score=0.3,
        cues=_PHONE_CUES,
    ),
    Recogniser(
        "national_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.55,
        cues=_PHONE_CUES,
        needs="(",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.3,
        cues="ssn|social security|taxpayer",
        confirm=_is_issuable_ssn,
        needs="-",
    ),
)


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")


def _score_match(
    segments: Column, segment_index: Column, recogniser: Recogniser
) -> Column:
    context_start = F.greatest(segment_index - _CONTEXT_SEGMENTS, F.lit(0))
    before = F.concat_ws(
        "", F.slice(segments, context_start + 1, segment_index - context_start)
    )
    after = F.concat_ws("", F.slice(segments, segment_index + 2, _CONTEXT_SEGMENTS))
    context_window = F.concat_ws(
        " ",
        F.right(before, F.lit(_CONTEXT_CHARS)),
        F.left(after, F.lit(_CONTEXT_CHARS)),
    )

    def adjust_score(context: Column) -> Column:
        adjustment = _CUE_BONUS * _contains_keyword(
            context, recogniser.cues
        ) - _DOUBT_PENALTY * _contains_keyword(context, _NEGATIVE_CUES)
        return F.round(F.least(recogniser.score + adjustment, F.lit(1.0)), 2)

    return let(context_window, adjust_score)


def _find_validated_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return a recogniser's validated spans. Offsets are the cumulative lengths of alternating gaps and matches."""

    def build_spans(
        matches: Column, segments: Column, char_offsets: Column, byte_offsets: Column
    ) -> Column:
        def match_to_span(match: Column, match_index: Column) -> Column:
            segment_index = 2 * match_index + 1
            fields = {
                "kind": F.lit(recogniser.kind),
                "start": F.get(char_offsets, segment_index - 1),
                "end": F.get(char_offsets, segment_index),
                "score": _score_match(segments, segment_index, recogniser),
                "base": F.lit(recogniser.base),
                "start_byte": F.get(byte_offsets, segment_index - 1),
                "end_byte": F.get(byte_offsets, segment_index),
            }
            span_struct = F.struct(
                *(value.alias(name) for name, value in fields.items())
            )
            return F.when(recogniser.confirm(match), span_struct)

        return F.filter(
            F.transform(matches, match_to_span), lambda candidate: candidate.isNotNull()
        )

    def locate_matches(matches: Column) -> Column:
        def segments_to_spans(segments: Column) -> Column:
            char_offsets = prefix_scan(
                F.transform(segments, lambda segment: F.length(segment)), operator.add
            )
            byte_offsets = prefix_scan(
                F.transform(segments, lambda segment: F.octet_length(segment)),
                operator.add,
            )
            return let(
                F.array(char_offsets, byte_offsets),
                lambda ends: build_spans(matches, segments, ends[0], ends[1]),
            )

        gaps = F.split(text, recogniser.pattern)
        interleaved = F.flatten(
            F.zip_with(
                gaps, matches, lambda gap, match: F.array(gap, coalesce_text(match))
            )
        )
        return F.when(
            F.size(matches) > 0, let(interleaved, segments_to_spans)
        ).otherwise(F.array())

    validated_spans = let(extract_matches(text, recogniser.pattern), locate_matches)
    return F.when(text.contains(recogniser.needs), validated_spans).otherwise(F.array())


def _running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum ``end_byte`` before each span, then the overall maximum."""
    end_offsets = F.transform(spans, lambda span: span["end_byte"])
    return prefix_scan(F.array_prepend(end_offsets, 0), F.greatest)


def detect_pii_spans(
    text: Column | str,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """Return an array of the PII spans in the full text, sorted by start; empty for null or empty text.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive), ``score``, ``base``
    and the same offsets in UTF-8 bytes. Every validated span of a base kind is reported, even if it overlaps
    one of another kind. Other kinds must reach ``min_score`` and are dropped if an earlier span covers them.
    Spans with the same start are ordered longest first.
    """

    def with_sort_key(span: Column) -> Column:
        sort_fields = {
            "start": span["start"],
            "longest": -span["end"],
            "added": ~span["base"],
            "span": span,
        }
        return F.struct(*(value.alias(name) for name, value in sort_fields.items()))

    def drop_contained_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["base"]
                | (span["end_byte"] > F.get(max_ends, index)),
            )

        return let(_running_max_end(spans), filter_by_max_end)

    candidates = F.concat(
        *(
            _find_validated_spans(coalesce_text(text), recogniser)
            for recogniser in recognisers
        )
    )
    accepted_spans = F.filter(
        candidates, lambda span: span["base"] | (span["score"] >= min_score)
    )
    sorted_spans = F.transform(
        F.sort_array(F.transform(accepted_spans, with_sort_key)),
        lambda entry: entry["span"],
    )
    return let(sorted_spans, drop_contained_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans from ``detect_pii_spans`` with tags like ``[EMAIL]``. Overlapping spans share the first tag."""

    def rebuild_text(pii_spans: Column, max_ends: Column, text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def prefix_with_tag(span: Column, index: Column) -> Column:
            previous_end = F.get(max_ends, index)
            start = span["start_byte"]
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                start >= previous_end, F.concat(slice_text(previous_end, start), tag)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text_bytes))
        return F.concat(
            F.concat_ws("", F.transform(pii_spans, prefix_with_tag)), suffix
        )

    def apply_mask(pii_spans: Column) -> Column:
        # Slice by byte offset, because slicing by character rescans the string from the start each time.
        text_bytes = F.make_valid_utf8(text).cast("binary")
        masked = let(
            _running_max_end(pii_spans),
            lambda max_ends: let(
                text_bytes, lambda utf8: rebuild_text(pii_spans, max_ends, utf8)
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked).otherwise(text)

    return let(spans, apply_mask)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``spans`` column by applying ``detect_pii_spans`` to ``text``, replacing any existing ``spans``."""
    return docs.withColumn(
        "spans", F.explode(F.array(detect_pii_spans("text", min_score)))
    )


def redact(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Mask the PII in ``text``. No rows are dropped; null, empty and PII-free texts are unchanged."""
    return docs.withColumn(
        "text",
        F.explode(
            F.array(mask_spans(F.col("text"), detect_pii_spans("text", min_score)))
        ),
    )
