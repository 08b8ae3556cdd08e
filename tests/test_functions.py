"""Tests for row-level column functions, using hand-written values. Malformed inputs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, split, struct, when

from genetally.errors import HeaderError
from genetally.functions import annotation, consequence, general, genotype, vcf
from genetally.functions.annotation import (
    FILTER_NAMES,
    PROBLEM_PREFIXES,
    AnnotationFormat,
    RepairRule,
)
from tests.studies import ANNOTATION_RULES, make_annotation
from tests.support import evaluate_rule


def assert_rule_outputs(spark, rule, expected: dict):
    assert dict(zip(expected, evaluate_rule(spark, rule, list(expected)))) == expected


def test_genotype_classes(spark):
    calls_by_class = {
        0: ["0/0", "0|0", "0", "00/0"],
        1: ["0/1", "1|0", "1/2", "10/1", "99999999999/1"],
        2: ["1/1", "2|2", "1", "01/1"],
        None: [None, "", ".", "./.", "./1", "0/.", "1/1/1", " 0/1", "1/1\n", "-1"],
    }
    assert_rule_outputs(
        spark,
        genotype.gt_class,
        {gt: gt_class for gt_class, calls in calls_by_class.items() for gt in calls},
    )


def test_gt_class_counts_only_specified_alleles(spark):
    expected = {
        "0/1": 0,
        "1/1": 0,
        "1/2": 1,
        "0|3": 1,
        "2/3": 2,
        "2": 2,
        "99999999999/2": 1,
    }
    assert_rule_outputs(
        spark, lambda gt: genotype.gt_class_for_alleles(gt, lit([2, 3])), expected
    )


def test_is_pass_requires_empty_filter_list(spark):
    assert (
        evaluate_rule(spark, genotype.is_pass, [[], None, ["AC0"], [None]])
        == [True] + [False] * 3
    )


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(["", " 1", "NA", "NaN", "1d", "1\n", "٣", None])
    assert_rule_outputs(
        spark,
        general.to_integer,
        {"+7": 7, "-01": -1, "1.5": None, "2147483648": None, **invalid_cases},
    )
    assert_rule_outputs(
        spark,
        general.to_decimal,
        {"1.": 1.0, "-.5": -0.5, "1e-3": 0.001, ".": None, **invalid_cases},
    )


def test_parses_prediction_label_and_score(spark):
    expected = {
        "tolerated(0.12)": ("tolerated", 0.12),
        "unknown(-)": ("unknown", None),
        "open(0.5": ("open", 0.5),
        "a(b(1))": ("a", None),
        "benign": (None, None),
        "": (None, None),
    }
    assert_rule_outputs(
        spark,
        lambda text: struct(
            annotation.prediction_label(text), annotation.prediction_score(text)
        ),
        expected,
    )


def test_variant_site(spark):
    expected = {"TX1:c.1A>T": "c.1A>T", "a:b:c": "b:c", "a:": "", "a": None, "": None}
    assert_rule_outputs(spark, annotation.variant_site, expected)


@pytest.mark.parametrize("repair", RepairRule)
def test_repair_commas_matches_per_comma_reference(spark, repair):
    def reference_repair(text: str) -> str:
        def choose_separator(match: re.Match) -> str:
            before = text[: match.start()]
            after = text[match.end() :]
            in_filter_list = after.startswith(FILTER_NAMES) and (
                repair is RepairRule.IMPORT or before.endswith(FILTER_NAMES)
            )
            return ";" if in_filter_list or after.startswith(PROBLEM_PREFIXES) else ","

        return re.sub(",", choose_separator, text)

    tokens = [
        "",
        "T|x",
        "END_TRUNC",
        "|SMALL_INTRON",
        "ANC_ALLELE\n",
        "BP_DIST:1",
        "MAX_ORF",
        "bp_dist",
        "\nBP_DIST",
    ]
    texts = [",".join(combination) for combination in product(tokens, repeat=3)]
    texts += [f"END_TRUNC,{token}" for token in (*PROBLEM_PREFIXES, *FILTER_NAMES)]
    assert_rule_outputs(
        spark,
        lambda text: annotation.repair_commas(text, repair),
        {text: reference_repair(text) for text in texts},
    )


def test_length_check_counts_empty_fields_and_accepts_missing_annotations(spark):
    valid = [
        [make_annotation()],
        [make_annotation(lof_info="A:1"), "BP_DIST:2"],
        None,
        [],
        [None],
    ]
    malformed = [
        [make_annotation() + "|"],
        [make_annotation()[:-1]],
        [make_annotation(), ""],
        [make_annotation(lof_info="A:1"), "NEW_KEY:2"],
    ]

    def is_malformed(fragments):
        return annotation.has_wrong_length(annotation.parse_records(fragments))

    assert evaluate_rule(spark, is_malformed, valid + malformed) == [False] * len(
        valid
    ) + [True] * len(malformed)


def test_worst_transcript_is_ranked_by_confidence_then_severity_then_record_order(
    spark,
):
    expected_indexes = {
        (
            make_annotation(lof="LC"),
            make_annotation(lof_flags="X"),
            make_annotation(consequence="intron_variant"),
        ): [2],
        (
            make_annotation(lof="LC"),
            make_annotation(lof_flags="X", consequence="intron_variant"),
        ): [1],
        (
            make_annotation(consequence="novel"),
            make_annotation(consequence="novel&intron_variant"),
        ): [1],
        (make_annotation(), make_annotation()): [0],
        (
            make_annotation("B"),
            make_annotation(""),
            make_annotation("A", canonical=""),
            make_annotation("A", feature_type="MotifFeature"),
        ): [1, 0],
    }

    def get_worst_indexes(text):
        return consequence.worst_transcript_per_gene(
            annotation.split_records(text), ANNOTATION_RULES
        )["record_index"]

    assert_rule_outputs(
        spark,
        get_worst_indexes,
        {",".join(records): indexes for records, indexes in expected_indexes.items()},
    )


@pytest.mark.parametrize(
    "ranks, expected", [({}, "c"), ({"a": 2, "b": 1}, "b"), ({"a": 2**31 - 1}, "a")]
)
def test_most_severe_term_sorts_unranked_last_and_breaks_ties_by_position(
    spark, ranks, expected
):
    assert_rule_outputs(
        spark,
        lambda text: consequence.most_severe_term(split(text, "&"), ranks)["term"],
        {"c&a&b": expected},
    )


def test_annotation_format_is_parsed_from_last_format_marker(spark):
    description = "Old Format: X|Y. Format: Allele| LoF|"
    assert AnnotationFormat.from_description(description).names == (
        "allele",
        " lof",
        "",
    )
    assert_rule_outputs(
        spark,
        annotation.declared_names,
        {description: ["allele", " lof", ""], "format: X": None},
    )


def test_missing_format_or_required_field_raises_header_error(spark):
    with pytest.raises(HeaderError, match="no annotation format"):
        AnnotationFormat.from_description("format: Allele")
    with pytest.raises(HeaderError, match="lacks the field 'lof'"):
        AnnotationFormat(("allele",)).field(col("record"), "lof")


def test_file_names_parse_identically_in_python_and_spark(spark):
    expected = {
        "exome_c1_b0_v1.vcf.gz": ("1", "0"),
        "exome_c11_b012.vcf.gz": ("11", "012"),
        "c23_b1_cX_b2_cY_b3.vcf.gz": ("X", "2"),
        **dict.fromkeys(
            [
                "exome_cM_b0.vcf.gz",
                "exome_c1_b0.vcf.gz.tmp",
                "exome_C1_b0.vcf.gz",
                "c1_b.vcf.gz",
            ]
        ),
    }

    def parse_chrom_and_batch(name):
        return when(
            vcf.file_chrom(name).isNotNull(),
            struct(vcf.file_chrom(name), vcf.file_batch(name)),
        )

    assert {name: vcf.parse_file_name(name) for name in expected} == expected
    assert_rule_outputs(spark, parse_chrom_and_batch, expected)


def test_info_list_uses_first_entry_with_matching_key(spark):
    expected = {
        "old_vep=x;vep=a=1,,b;vep=c": ["a=1", "", "b"],
        **dict.fromkeys(["vep=.", "vep=;vep=a", "vep", "."]),
    }
    assert_rule_outputs(spark, lambda info: vcf.info_list(info, "vep"), expected)
