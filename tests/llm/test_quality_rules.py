from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from genetally.llm import queries
from genetally.llm.quality_rules import QualityRules, check_quality
from genetally.llm.suffix_array import build_suffix_and_lcp_arrays
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
)
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    require_sample_study,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    n_repeat_words, n_symbols = len(find_repeated_ngram_positions(words, 3)), sum(
        map((text or "").count, "#*$%&|<>")
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    symbols = [*values, 0]
    suffix_array, lcp = build_suffix_and_lcp_arrays(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        [x == y for x, y in zip(*pair)].index(False)
        for pair in zip(suffixes, suffixes[1:])
    ]


def test_edge_case_metrics_match_reference_without_shuffle(spark):
    reports_df = check_quality(documents(spark, make_edge_case_rows()))
    assert collect_sorted_rows(reports_df, *BASE_COLUMNS) == sort_rows(
        compute_expected_base_metrics(*row) for row in make_edge_case_rows()
    )
    assert "Exchange" not in get_physical_plan(reports_df)


def test_spans_coverage_and_longest_repeat_match_brute_force(spark):
    texts = [
        generate_text(seed, seed, ["a"]).replace(",", "").replace(".", "")
        for seed in range(80)
    ]
    for report in check_quality(
        documents(spark, enumerate(texts)), QualityRules(min_repeat_words=4)
    ).collect():
        words = WORD_PATTERN.findall(texts[report.doc_id])
        covered_positions = find_repeated_ngram_positions(words, 4)
        assert [
            pos for span in report.repeated_spans for pos in range(*span)
        ] == sorted(covered_positions)
        assert all(span.end not in covered_positions for span in report.repeated_spans)
        assert report.covered_fraction == sum(
            len(words[pos]) for pos in covered_positions
        ) / max(report.word_chars, 1)
        assert report.longest_repeat == max(
            (n for n in range(4, 80) if find_repeated_ngram_positions(words, n)),
            default=0,
        )


def test_thresholds_apply_independently_and_boundary_values_pass(spark):
    def make_text_with_repeat(n_repeated: int, n_filler: int) -> str:
        return f"{generate_text(1, n_repeated)} {generate_text(2, n_filler)} {generate_text(1, n_repeated)}"

    texts = [
        generate_text(3, 50),
        generate_text(3, 49),
        make_text_with_repeat(45, 110),
        make_text_with_repeat(250, 3000),
        make_text_with_repeat(251, 3000),
    ]
    actual = collect_sorted_rows(
        check_quality(documents(spark, enumerate(texts))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, False, True),
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (4, False, False),
    ]


def test_detects_distant_repeat_in_multi_megabyte_text(spark):
    filler = " ".join(map(str, range(400_000)))
    (report,) = check_quality(
        documents(
            spark, [(1, f"{generate_text(1, 300)} {filler} {generate_text(1, 300)}")]
        )
    ).collect()
    assert report.repeated_spans == [(0, 300), (400_300, 400_600)]


def test_empty_input_returns_no_rows(spark):
    assert check_quality(documents(spark, [])).collect() == []


def test_repetition_rules_match_reference_on_sample_corpus(spark):
    data_dir = require_sample_study("sf0.001")
    expected = (
        compute_expected_base_metrics(row["doc_id"], row["text"])
        for row in read_sample_table(data_dir, "documents")
    )
    assert collect_sorted_rows(
        queries.repetition_rules(spark, data_dir), *BASE_COLUMNS
    ) == sort_rows(expected)
