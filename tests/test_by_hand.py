"""Test queries against hand-computed results for a small synthetic study."""

import math

import pytest

from genetally.models.constraint import poisson_upper_bound
from genetally.plans.outputs import Outputs
from genetally.queries import burden, cohort, delivery, selection
from tests.studies import (
    to_line_rows,
    make_genotype_call,
    make_annotation,
    make_sample_columns,
    variant,
    make_vcf_header,
    write_study,
)
from tests.support import assert_same_rows, collect_sorted_rows

SYNONYMOUS_FIELDS = {"consequence": "synonymous_variant", "lof": ""}
OTHER_SAMPLES = [f"x{number:02d}" for number in range(96)]
TABLES = {
    "sample_columns": make_sample_columns([*"abcd", *OTHER_SAMPLES]),
    "sample_traits": [
        {"s": s, "is_case": s in ("a", "b", "x00")}
        for s in [*"abcd", *OTHER_SAMPLES[:6]]
    ],
    "variant_records": [
        variant(1, make_annotation("A")),
        variant(2, make_annotation("A", consequence="frameshift_variant")),
        variant(3, make_annotation("A", consequence="start_lost")),
        variant(4, make_annotation("A"), pos=1),
        variant(
            5,
            make_annotation("B"),
            make_annotation(
                "ALIAS", symbol_source="EntrezGene", consequence="start_lost"
            ),
        ),
        variant(
            6,
            make_annotation("A", **SYNONYMOUS_FIELDS),
            make_annotation("C", **SYNONYMOUS_FIELDS),
        ),
        variant(7, make_annotation("C", **SYNONYMOUS_FIELDS)),
        variant(8, make_annotation("C", **SYNONYMOUS_FIELDS), filters=["AC0"]),
    ],
    "genotype_calls": [
        *(
            make_genotype_call(1, "a"),
            make_genotype_call(1, "a"),
            make_genotype_call(1, "c"),
            make_genotype_call(1, "unlisted"),
        ),
        *(
            make_genotype_call(2, "a"),
            make_genotype_call(2, "b", "1/1"),
            make_genotype_call(2, "d", "./."),
        ),
        *(
            make_genotype_call(3, "b"),
            make_genotype_call(4, "c"),
            make_genotype_call(6, "a"),
            make_genotype_call(7, "a"),
            make_genotype_call(8, "a"),
        ),
    ],
    "vcf_lines": to_line_rows(
        {
            "x_c21_b0.vcf.gz": make_vcf_header("abc", ["one", "two"]),
            "x_c21_b10.vcf.gz": make_vcf_header("acbd", ["two", "one"]),
            "x_c5_b10.vcf.gz": ["no header"],
            "x_c5_b9.vcf.gz": make_vcf_header("ab", ["one", "two"]),
        }
    ),
}


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("by hand"), TABLES)


def test_rare_lof_burden(spark, study):
    # The allele counts are 2, 3, 1 and 1 out of 200, but variant 2 has only 99 non-missing calls (198 alleles).
    gene_a_rows = [
        ("all", 4, 4 / 200 + 3 / 198, 2, 1),
        ("rare", 3, 4 / 200, 3, 0),
        ("singleton", 2, 2 / 200, 2, 0),
        ("very_rare", 0, 0.0, 0, 0),
    ]
    expected = [("1", "A", *row) for row in gene_a_rows] + [
        ("1", "B", row[0], 0, 0.0, 0, 0) for row in gene_a_rows
    ]
    assert_same_rows(
        collect_sorted_rows(burden.rare_lof_burden(spark, study)), expected
    )


def test_gene_top_variants(spark, study):
    expected = [
        ("1", "A", 1, 2, 2, "frameshift_variant", 3, 3 / 198, 3 / 7),
        ("1", "A", 2, 1, 1, "stop_gained", 2, 2 / 200, 2 / 7),
        ("1", "A", 3, 3, 3, "start_lost", 1, 1 / 200, 1 / 7),
    ]
    assert_same_rows(
        collect_sorted_rows(burden.gene_top_variants(spark, study)), expected
    )


def test_compound_het_knockouts_require_two_distinct_positions(spark, study):
    expected = [
        ("1", "A", "a", "possible_compound_het", [], [1, 2]),
        ("1", "A", "b", "homozygous", [2], [3]),
    ]
    assert collect_sorted_rows(burden.gene_knockouts(spark, study)) == expected


def test_gene_burden_association(spark, study):
    expected = [
        (
            "1",
            "A",
            2,
            1,
            1,
            6,
            2.5 * 6.5 / (1.5 * 1.5),
            10 * (2 * 6 - 1) ** 2 / (3 * 7 * 3 * 7),
        ),
        ("1", "B", 0, 3, 0, 7, 0.5 * 7.5 / (3.5 * 0.5), None),
    ]
    assert_same_rows(
        collect_sorted_rows(burden.gene_burden_association(spark, study)), expected
    )


def test_sample_qc_outliers(spark, study):
    def z_score(n_carried: int) -> float:
        return (n_carried - 8 / 100) / math.sqrt((16 + 4 + 4) / 100 - (8 / 100) ** 2)

    carrier_rows = [
        ("a", 0, 4, 1.0, z_score(4), True),
        ("b", 0, 2, 1.0, z_score(2), False),
        ("c", 0, 2, 1.0, z_score(2), False),
    ]
    expected = [
        *carrier_rows,
        ("d", 1, 0, 6 / 7, z_score(0), True),
        *((s, 0, 0, 1.0, z_score(0), False) for s in OTHER_SAMPLES),
    ]
    assert_same_rows(
        collect_sorted_rows(cohort.sample_qc_outliers(spark, study)), expected
    )


def test_lof_mode_comparison(spark, study):
    expected = [
        ("1", "A", 4, 3, 3, 2),
        ("1", "ALIAS", 0, 0, 1, 0),
        ("1", "B", 1, 1, 0, 1),
    ]
    assert collect_sorted_rows(selection.lof_mode_comparison(spark, study)) == expected


def test_vcf_header_drift(spark, study):
    assert collect_sorted_rows(delivery.vcf_header_drift(spark, study)) == [
        ("x_c21_b0.vcf.gz", "21", 2, True, 0),
        ("x_c21_b10.vcf.gz", "21", 2, False, 3),
        ("x_c5_b10.vcf.gz", "5", None, False, 2),
        ("x_c5_b9.vcf.gz", "5", 2, True, 0),
    ]


def test_gene_lof_constraint(spark, study):
    # Three LoF and three synonymous sites have carriers. The Poisson upper bound for 3 is half the 95th percentile of chi-square(8).
    expected = [
        ("1", "A", 3, 1, 1.0, 3.0, 15.507313055865453 / 2, 5),
        ("1", "C", 0, 2, 2.0, 0.0, math.log(20) / 2, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(burden.gene_lof_constraint(spark, study)), expected
    )
    assert poisson_upper_bound(10_000) == pytest.approx(10_166.06, abs=0.01)


def test_constraint_metrics_are_null_without_synonymous_sites(spark, tmp_path):
    data_dir = write_study(
        tmp_path, TABLES | {"variant_records": TABLES["variant_records"][:1]}
    )
    assert collect_sorted_rows(burden.gene_lof_constraint(spark, data_dir)) == [
        ("1", "A", 1, 0, None, None, None, None)
    ]


def test_report_includes_shared_sample_counts(spark, study, tmp_path):
    cohort.shared_samples_positional(spark, study, output_prefix=str(tmp_path))
    report = Outputs(spark, str(tmp_path)).read_report("samples")
    assert (
        report["shared"] == 100
        and list(report["per_chromosome"].values()) == [100] * 24
    )
