"""Detect licenses by aligning passages of text with license templates.

Matching ignores case, punctuation and line breaks, so comment markers and line wrapping have no effect. A
prefilter uses word counts to compute an upper bound on coverage, first per text and then per sliding window.
It skips only windows that cannot reach the threshold, so it adds no false negatives. No shuffle is required.
"""

import math
import string
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    col,
    lit,
    try_element_at,
)

from genetally.functions.general import alias_columns, string_array
from genetally.llm import ragged
from genetally.llm.license_templates import CATEGORIES, TEMPLATES, Template
from genetally.llm.patience import align
from genetally.llm.texts import Tokens, apply_text_udf

_FINDING_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_FINDINGS_SCHEMA = "ARRAY<STRUCT<license: STRING, category: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map all other bytes to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
# (lead byte, byte length) of UTF-8 punctuation and symbols, such as curly quotes, dashes and spaces.
_MULTIBYTE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_span_ratio: float = 1.5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each text for licenses, returning one row per input row. Null and duplicate ids are preserved.

    - `findings`: passages, in text order, that match at least `min_coverage` of a template's words within
      `max_span_ratio` times the template's length. `start` and `end` (exclusive) are code point offsets.
    - `licenses`, `category`: the sorted distinct license names, and the most restrictive category (null if none).

    When findings overlap, the one with the most matched minus missing words is kept. Ties are broken by
    shortest span, then position, then template order. A null or empty text has no findings, and long texts
    are scanned in full. Other columns are ignored. Empty input returns no rows.
    """
    findings = apply_text_udf(
        _Scanner(templates, min_coverage, max_span_ratio).scan,
        _FINDINGS_SCHEMA,
        text_column,
    )
    matched_categories = array_intersect(string_array(CATEGORIES), "findings.category")
    license_names = array_sort(array_distinct("findings.license"))
    summary_columns = alias_columns(
        licenses=license_names, category=try_element_at(matched_categories, lit(-1))
    )
    findings_df = docs.select(col(id_column).alias("id"), findings.alias("findings"))
    return findings_df.select(col("id").alias(id_column), *summary_columns, "findings")


class _Alignment(NamedTuple):
    """A template match starting at word index `first`. Better matches sort first."""

    shortfall: int
    n_words: int
    first: int
    template: int
    coverage: float

    @property
    def end(self) -> int:
        return self.first + self.n_words


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_span_ratio: float
    ):
        words = Tokens.words(
            _normalize_texts(
                pa.array(
                    [text for t in templates for text in (t.text, t.required)],
                    pa.string(),
                )
            )
        )
        encoded_texts = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self._templates = templates
        self._vocabulary = words.distinct
        self._wordings = encoded_texts[0::2]
        self._required = [set(codes) for codes in encoded_texts[1::2]]
        if not (all(self._wordings) and 0 < min_coverage <= 1 <= max_span_ratio):
            raise ValueError(
                "a scan needs templates with words, a coverage up to 1 and a stretch of at least 1"
            )
        self._needed = [
            math.ceil(round(min_coverage * len(codes), 9)) for codes in self._wordings
        ]
        self._widths = [
            math.ceil(max_span_ratio * len(codes)) for codes in self._wordings
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        words = Tokens.words(normalized)
        codes = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        findings = [[]] * len(texts)
        for row, template_ids in self._possible_templates(codes, words.bounds).items():
            row_codes = codes[words.bounds[row] : words.bounds[row + 1]]
            best_matches = _remove_overlaps(
                [
                    match
                    for template_id in template_ids
                    for match in self._alignments(row_codes, template_id)
                ]
            )
            if best_matches:
                findings[row] = self._described(
                    best_matches,
                    *_word_spans(texts[row : row + 1], normalized[row : row + 1]),
                )
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    def _possible_templates(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, list[int]]:
        """Map row indices to the templates that pass the word count prefilter, omitting rows with no candidates."""
        known_positions = np.flatnonzero(codes >= 0)
        unique_tokens, counts = Tokens(
            self._vocabulary,
            codes[known_positions],
            np.searchsorted(known_positions, bounds),
        ).tallied()
        candidates = {}
        for template_id, (template_codes, required) in enumerate(
            zip(self._wordings, self._required)
        ):
            template_counts, required_mask = (
                np.bincount(list(words), minlength=len(self._vocabulary))
                for words in (template_codes, required)
            )
            max_matches = ragged.segment_sum(
                np.minimum(counts, template_counts[unique_tokens.codes]),
                unique_tokens.bounds,
            )
            for row in np.flatnonzero(
                (max_matches >= self._needed[template_id])
                & (unique_tokens.total(required_mask) == len(required))
            ):
                candidates.setdefault(row, []).append(template_id)
        return candidates

    def _alignments(self, codes: np.ndarray, template_id: int) -> Iterator[_Alignment]:
        template_codes = self._wordings[template_id]
        min_matches = self._needed[template_id]
        positions = np.flatnonzero(np.isin(codes, template_codes))
        positions, words = positions.tolist(), codes[positions].tolist()
        skip_until = 0
        for start, end in _iter_candidate_ranges(
            positions,
            words,
            Counter(template_codes),
            min_matches,
            self._widths[template_id],
        ):
            if start < skip_until:
                continue
            matches = align(words[start:end], template_codes)
            if len(matches) >= min_matches and self._required[template_id] <= {
                template_codes[index] for _, index in matches
            }:
                first_pos = positions[start + matches[0][0]]
                last_pos = positions[start + matches[-1][0]]
                cost = len(template_codes) - 2 * len(matches)
                yield _Alignment(
                    cost,
                    last_pos + 1 - first_pos,
                    first_pos,
                    template_id,
                    len(matches) / len(template_codes),
                )
                # Skip past an exact match, since no overlapping alignment can score better.
                if len(matches) == len(template_codes) == last_pos + 1 - first_pos:
                    skip_until = start + matches[-1][0] + 1

    def _described(
        self, alignments: list[_Alignment], starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple]:
        return [
            (
                template.license,
                template.category,
                alignment.coverage,
                starts[alignment.first],
                ends[alignment.end - 1],
            )
            for alignment in alignments
            for template in [self._templates[alignment.template]]
        ]


def _iter_candidate_ranges(
    positions: list[int],
    words: list[int],
    missing_counts: Counter,
    min_matches: int,
    window_size: int,
) -> Iterator[tuple[int, int]]:
    """Yield ranges of `words` with at least `min_matches` template words, in any order, within `window_size` positions."""
    end = n_matched = 0
    for start, position in enumerate(positions):
        while end < len(positions) and positions[end] < position + window_size:
            n_matched += missing_counts[words[end]] > 0
            missing_counts[words[end]] -= 1
            end += 1
        if n_matched >= min_matches:
            yield start, end
        missing_counts[words[start]] += 1
        n_matched -= missing_counts[words[start]] > 0


def _remove_overlaps(alignments: list[_Alignment]) -> list[_Alignment]:
    """Greedily select the best non-overlapping alignments and return them in text order."""
    selected = []
    for alignment in sorted(alignments):
        index = bisect_left(selected, alignment.end, key=lambda other: other.first)
        if not index or selected[index - 1].end <= alignment.first:
            insort(selected, alignment, key=lambda other: other.first)
    return selected


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace punctuation and symbols with spaces, preserving byte offsets."""
    data, bounds = ragged.from_arrow(texts)
    normalized = np.frombuffer(
        bytearray(data).translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    for lead_byte, length in _MULTIBYTE_PUNCTUATION:
        normalized[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            ord(" ")
        )
    return ragged.to_binary_array(normalized, bounds).view(pa.string())


def _word_spans(text: pa.Array, normalized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in code points, of each word in a single text."""
    offsets = np.flatnonzero(
        np.diff(
            ragged.from_arrow(normalized)[0] != ord(" "), prepend=False, append=False
        )
    )
    continuation_bytes = np.flatnonzero(ragged.from_arrow(text)[0] & 0xC0 == 0x80)
    offsets -= np.searchsorted(continuation_bytes, offsets)
    return offsets[0::2], offsets[1::2]
