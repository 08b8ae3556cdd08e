from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from genetally.llm import queries
from genetally.llm.license_templates import TEMPLATES, Template
from genetally.llm.licenses import scan_licenses
from genetally.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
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


def collect_license_findings(spark, texts: list[str], **options) -> list[list[tuple]]:
    """Return a list of (license, coverage, matched text) findings for each input text."""
    rows = sorted(
        scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(f.license, f.coverage, text[f.start : f.end]) for f in row.findings]
        for row, text in zip(rows, texts)
    ]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_is_a_maximal_common_subsequence(text, template):
    matches = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in matches
    )
    for (a, b), (c, d) in pairwise([(-1, -1), *matches, (len(text), len(template))]):
        assert a < c and b < d and not set(text[a + 1 : c]) & set(template[b + 1 : d])
    assert align(text, text) == [(i, i) for i in range(len(text))]


def test_alignment_prefers_unique_anchors_over_longer_matches():
    assert align("xaaa", "aaax") == [(0, 3)]


def test_distinguishes_similar_license_templates_in_code_comments(spark):
    comments = [
        "/* " + template.text.upper().replace(" ", "\n * ") + " */"
        for template in TEMPLATES
    ]
    actual = collect_license_findings(
        spark,
        [
            f"😀 {generate_text(1, 40)} the {comment} the {generate_text(2, 40)}"
            for comment in comments
        ],
    )
    for findings, template, comment in zip(actual, TEMPLATES, comments):
        assert findings == [(template.license, 1.0, comment.strip("/*. "))]


def test_edits_reduce_coverage_and_near_misses_are_ignored(spark):
    notice = "Released under the MIT License"
    words = TEMPLATES[0].text.split()
    edited = " ".join(
        "changed" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    near_misses = [
        "Released under the BSD License",
        " ".join(sorted(words)),
        "all " + generate_text(1, 30) + " rights reserved",
    ]
    texts = [
        edited,
        f"“{notice}” {notice}; all rights reserved",
        f"{'the ' * 600_000}{notice}",
        *near_misses,
    ]
    (
        ((name, coverage, _),),
        multi_notice_findings,
        long_text_findings,
        *near_miss_findings,
    ) = collect_license_findings(spark, texts)
    assert name == "MIT" and 0.85 < coverage < 0.95
    assert multi_notice_findings == [("MIT", 1.0, notice)] * 2 + [
        ("All-Rights-Reserved", 1.0, "all rights reserved")
    ]
    assert (
        long_text_findings == [("MIT", 1.0, notice)] and near_miss_findings == [[]] * 3
    )


def test_finds_every_occurrence_of_repeated_notice(spark):
    (findings,) = collect_license_findings(spark, [f"{TEMPLATES[0].text}\n" * 2000])
    assert findings == [("MIT", 1.0, TEMPLATES[0].text.rstrip("."))] * 2000


def test_custom_templates_match_at_coverage_threshold_and_break_ties(spark):
    templates = [
        Template(name, "permissive", "één two three four five")
        for name in ("first", "second")
    ]
    actual = collect_license_findings(
        spark, ["één two x four five", "één two x y five"], templates=templates
    )
    assert actual == [[("first", 0.8, "één two x four five")], []]


def test_edge_case_rows_have_no_findings_and_strictest_category_is_reported(spark):
    dual_license_row = (
        99,
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
    )
    scanned_df = scan_licenses(
        documents(spark, [*make_edge_case_rows(), dual_license_row])
    )
    expected = [
        *((doc_id, [], None) for doc_id, _ in make_edge_case_rows()),
        (99, ["CC-BY-NC-4.0", "MIT"], "restricted"),
    ]
    assert collect_sorted_rows(scanned_df.drop("findings")) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_finds_only_expected_licenses_in_sample_corpus(spark):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "the GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    data_dir = require_sample_study("sf0.01")
    rows = read_sample_table(data_dir, "documents")
    expected = sort_rows(
        (row["doc_id"], [name for name in notices if notices[name] in row["text"]])
        for row in rows
    )
    assert (
        collect_sorted_rows(
            queries.license_findings(spark, data_dir), "doc_id", "licenses"
        )
        == expected
    )


def test_spdx_tags_match_only_the_named_license(spark):
    names = [
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-3.0",
        "LGPL-3.0",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    ]
    tags = [
        f"// SPDX-License-Identifier: {name}\nint main() {{}}"
        for name in [*names, "GPL-2.0-or-later", "Unheard"]
    ]
    actual = (
        scan_licenses(documents(spark, list(enumerate(tags))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == [
        *([name] for name in names),
        ["GPL-2.0"],
        [],
    ]
