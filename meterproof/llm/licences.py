"""Licence detection using the Dice coefficient over word bigrams, with DataFrame functions only.

A licence may be a whole file or one line of a long text, so the whole text, each paragraph, each line and
each sentence are compared with the templates. The coefficient for sets of ``m`` and ``n`` bigrams is at most
``2 * min(m, n) / (m + n)``, which prunes most templates by size alone. A notice may also appear within a
sentence, so wherever a template's first two words occur, a window of the template's length is compared too.
The templates are literals in the query plan, and no shuffle is needed.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.llm.columns import let, extract_matches, coalesce_text
from meterproof.llm.licence_templates import FAMILIES, TEMPLATES, LicenceTemplate

_TERM_PATTERN = r"[\p{L}\p{N}]+"
# Blank lines (including those in comment blocks), line breaks and sentence boundaries.
_PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?;]\s")
_TEMPLATE_SCHEMA = (
    "array<struct<licence: string, family: string, strictness: int, bigrams: array<string>,"
    " opening: string, n_words: int>>"
)
# Template-length windows need a high threshold because short notices differ only in the licence name.
_MIN_WINDOW_MATCH_PERCENT = 90


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _template_words(template: LicenceTemplate) -> list[str]:
    return re.findall(r"[^\W_]+", template.text.lower().replace("licence", "license"))


def _template_bigrams(template: LicenceTemplate) -> set[tuple[str, str]]:
    bigrams = set(pairwise(_template_words(template)))
    if not bigrams or template.family not in FAMILIES:
        raise ValueError(
            f"a template of {template.licence} needs two words and one of the families {FAMILIES}"
        )
    return bigrams


def _select_anchor_words(bigrams: set[tuple[str, str]], min_percent: int) -> set[str]:
    """Select long template words such that a passage must contain at least one to reach the threshold."""
    min_overlap = math.ceil(len(bigrams) * min_percent / (200 - min_percent))
    anchors, uncovered = set(), bigrams
    while len(uncovered) >= min_overlap:
        anchor = max(
            (word for bigram in uncovered for word in bigram),
            key=lambda word: (len(word), word),
        )
        anchors.add(anchor)
        uncovered = {bigram for bigram in uncovered if anchor not in bigram}
    return anchors


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word))
    )


def _total_bigram_count(bigrams: Column, template: Column) -> Column:
    return F.size(bigrams).cast("long") + F.size(template["bigrams"])


def _meets_dice_threshold(overlap: Column, total: Column, min_percent: int) -> Column:
    return 200 * overlap.cast("long") >= min_percent * total


def _score_template(bigrams: Column, template: Column, min_percent: int) -> Column:
    """Return a struct of Dice score and template metadata that sorts worst to best, or null below the threshold."""

    def build_match(overlap: Column) -> Column:
        total = _total_bigram_count(bigrams, template)
        metadata_cols = (
            template[name].alias(name) for name in ("strictness", "licence", "family")
        )
        return F.when(
            _meets_dice_threshold(overlap, total, min_percent),
            F.struct((2 * overlap / total).alias("dice"), *metadata_cols),
        )

    return let(F.size(F.array_intersect(bigrams, template["bigrams"])), build_match)


def _best_template_match(
    bigrams: Column, templates: Column, min_percent: int
) -> Column:
    """Return a passage's best match, or null if none reaches the threshold. Ties go to the stricter template."""

    def passes_size_filter(template: Column) -> Column:
        return _meets_dice_threshold(
            F.least(F.size(bigrams), F.size(template["bigrams"])),
            _total_bigram_count(bigrams, template),
            min_percent,
        )

    return F.array_max(
        F.transform(
            F.filter(templates, passes_size_filter),
            lambda template: _score_template(bigrams, template, min_percent),
        )
    )


def _window_matches(
    words: Column, templates: Column, opening_bigrams: Sequence[str], min_percent: int
) -> Column:
    """Return the best match starting at each word, scoring each template against a window of its own length."""
    first_words = sorted({opening.split(" ")[0] for opening in opening_bigrams})

    def best_match_at(word: Column, position: Column) -> Column:
        def score_window(template: Column) -> Column:
            window_bigrams = let(
                F.slice(words, position + 1, template["n_words"]), _bigrams
            )
            return let(
                window_bigrams,
                lambda bigrams: _score_template(bigrams, template, min_percent),
            )

        def match_opening(opening: Column) -> Column:
            candidates = F.filter(
                templates, lambda template: template["opening"] == opening
            )
            return F.when(
                opening.isin(*opening_bigrams),
                F.array_max(F.transform(candidates, score_window)),
            )

        return F.when(
            word.isin(first_words),
            let(F.concat_ws(" ", word, F.get(words, position + 1)), match_opening),
        )

    return F.transform(words, best_match_at)


def match_licences(
    text: Column | str,
    min_percent: int = 80,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
) -> Column:
    """Return a text's licences as an array of ``licence``, ``family`` and ``dice`` structs, best match first."""
    if not templates or not 0 < min_percent <= 100:
        raise ValueError(
            "a scan needs templates, and a threshold from 1 to 100 percent"
        )
    bigrams_by_template = {
        template: _template_bigrams(template) for template in templates
    }
    anchors = sorted(
        set().union(
            *(
                _select_anchor_words(bigrams, min_percent)
                for bigrams in bigrams_by_template.values()
            )
        )
    )
    entries = [
        {
            "licence": template.licence,
            "family": template.family,
            "strictness": FAMILIES.index(template.family),
            "bigrams": sorted(map(" ".join, bigrams)),
            "opening": " ".join(_template_words(template)[:2]),
            "n_words": len(_template_words(template)),
        }
        for template, bigrams in bigrams_by_template.items()
    ]
    templates_col = F.from_json(F.lit(json.dumps(entries)), _TEMPLATE_SCHEMA)
    opening_bigrams = sorted({entry["opening"] for entry in entries})

    def has_anchor(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchors))

    def match_words(words: Column) -> Column:
        best_match = let(
            _bigrams(words),
            lambda bigrams: _best_template_match(bigrams, templates_col, min_percent),
        )
        return F.when(has_anchor(words), best_match)

    def deduplicate_by_licence(ranked: Column) -> Column:
        def get_best_match(licence: Column) -> Column:
            match = F.element_at(
                ranked, F.array_position(ranked["licence"], licence).cast("int")
            )
            return F.struct(
                *(match[name].alias(name) for name in ("licence", "family", "dice"))
            )

        return F.transform(F.array_distinct(ranked["licence"]), get_best_match)

    def scan(normalised: Column, words: Column) -> Column:
        passages = F.array_distinct(
            F.concat(
                F.array(normalised),
                *(F.split(normalised, pattern) for pattern in _PASSAGE_BREAKS),
            )
        )
        matches = F.concat(
            F.transform(
                passages,
                lambda passage: let(
                    extract_matches(passage, _TERM_PATTERN), match_words
                ),
            ),
            _window_matches(
                words,
                templates_col,
                opening_bigrams,
                max(min_percent, _MIN_WINDOW_MATCH_PERCENT),
            ),
        )
        ranked = F.sort_array(
            F.filter(matches, lambda match: match.isNotNull()), asc=False
        )
        return F.when(has_anchor(words), let(ranked, deduplicate_by_licence)).otherwise(
            F.array()
        )

    return let(
        _normalise_text(coalesce_text(text)),
        lambda normalised: let(
            extract_matches(normalised, _TERM_PATTERN), partial(scan, normalised)
        ),
    )


def scan_licences(
    docs: DataFrame,
    min_percent: int = 80,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
) -> DataFrame:
    """Add all matched ``licences``, the best match's ``licence`` and ``dice``, and the ``strictest_family``.

    Matching ignores case, punctuation and the "licence"/"license" spelling. A text without a match, including
    a null or empty one, gets an empty array and nulls. Ties go to the stricter family, then to the name that
    sorts last. Texts are not truncated. Returns one row per input row, replacing any existing columns with
    the same names.
    """
    scanned = docs.withColumn(
        "licences", F.explode(F.array(match_licences("text", min_percent, templates)))
    )
    best_match = F.get("licences", 0)
    matched_families = F.filter(
        F.lit(list(FAMILIES)),
        lambda family: F.array_contains("licences.family", family),
    )
    return scanned.withColumns(
        {
            "licence": best_match["licence"],
            "dice": best_match["dice"],
            "strictest_family": F.try_element_at(matched_families, F.lit(-1)),
        }
    )
