"""Quality rules: reject documents that are too short or too repetitive.

A suffix array over a document's words finds every maximal repeated passage, regardless of length or
distance. The rules limit the fraction of the text covered by repeats and the length of the longest repeat.
Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from genetally.llm import ragged
from genetally.llm.suffix_array import find_maximal_repeats
from genetally.llm.texts import Tokens, count_bytes, apply_text_udf

SYMBOLS = b"#*$%&|<>"

_REPORT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, kept BOOLEAN, covered_fraction DOUBLE, longest_repeat BIGINT, "
    "repeated_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, with lengths measured in words.

    The base rules require at least `min_words` words, with at most `max_window_percent` percent of them in duplicate
    n-grams of length `window_words`. In addition, repeats of at least `min_repeat_words` may cover at most
    `max_covered_fraction` of the word characters, and no repeat may be longer than `max_repeat_words`.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 250

    def __post_init__(self):
        if min(self.window_words, self.min_repeat_words) < 1:
            raise ValueError("a repeat has at least one word")


def check_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return the id and the `quality_report` fields for each input row.

    Null and duplicate ids pass through unchanged, other columns are ignored, and empty input produces empty output.
    """
    reports = docs.select(
        col(id_column).alias("id"), quality_report(text_column, rules).alias("report")
    )
    return reports.select(col("id").alias(id_column), "report.*")


def quality_report(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics and pass/fail flags for a whole text.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in n-grams that occur at least twice.
    - `repeated_spans`: the union of all long repeats, as end-exclusive word offsets.
    - `covered_fraction`, `longest_repeat`: their fraction of `word_chars`, and the length of the longest in words.
    - `base_failed`, `kept`: whether any base rule fails, and whether all rules pass.

    Every occurrence of a repeat counts, including the first, and occurrences may overlap. A value equal to its
    threshold passes. All metrics are 0 for a null or empty text, so it is rejected as too short.
    """
    return apply_text_udf(partial(_compute_reports, rules=rules), _REPORT_SCHEMA, text)


def _compute_reports(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Tokens.words(texts)
    lines = Tokens.lines(texts)
    char_offsets = ragged.lengths_to_bounds(
        pc.utf8_length(words.distinct).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.bounds])
    starts, ends = _find_repeats(words, min(rules.window_words, rules.min_repeat_words))
    is_window = ends - starts >= rules.window_words
    is_long = ends - starts >= rules.min_repeat_words

    span_starts, span_ends, span_bounds = _merge_spans(
        starts[is_window], ends[is_window], words.bounds
    )
    n_repeat_words = ragged.segment_sum(span_ends - span_starts, span_bounds)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * words.counts
    )

    span_starts, span_ends, span_bounds = _merge_spans(
        starts[is_long], ends[is_long], words.bounds
    )
    coverage = ragged.segment_sum(
        char_offsets[span_ends] - char_offsets[span_starts], span_bounds
    ) / np.maximum(word_chars, 1)
    longest = ragged.segment_max(
        (ends - starts)[is_long], np.searchsorted(starts[is_long], words.bounds)
    )
    text_starts = words.bounds[ragged.segment_ids(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )

    report = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": lines.counts - lines.tallied()[0].counts,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (coverage <= rules.max_covered_fraction)
        & (longest <= rules.max_repeat_words),
        "covered_fraction": coverage,
        "longest_repeat": longest,
        "repeated_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }
    return pa.record_batch(report).to_struct_array()


def _find_repeats(words: Tokens, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal repeats within each text, as start and end offsets into `words.codes`.

    All texts share one suffix array: each gets a disjoint symbol range and ends with a unique sentinel.
    """
    text_ids = ragged.segment_ids(ragged.lengths_to_bounds(words.counts + 1))
    symbols = text_ids * (len(words.distinct) + 1) + np.insert(
        words.codes + 1, words.bounds[1:], 0
    )
    starts, ends = find_maximal_repeats(symbols, min_length)
    return starts - text_ids[starts], ends - text_ids[starts]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or touch within a text, returning their starts, ends and per-text bounds."""
    is_start = ragged.run_start_mask(np.searchsorted(text_bounds, starts, "right"))
    is_start[1:] |= starts[1:] > ends[:-1]
    return (
        starts[is_start],
        ends[np.roll(is_start, -1)],
        np.searchsorted(starts[is_start], text_bounds),
    )
