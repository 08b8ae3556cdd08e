from fractions import Fraction
from functools import cache
from itertools import product
from math import factorial

import pytest

from genetally.genome import AUTOSOMES
from genetally.models.hardy_weinberg import exact_test
from genetally.queries import burden, cohort, cohort_sql, genes_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@cache
def by_enumeration(n_hom_ref: int, n_het: int, n_hom_alt: int) -> tuple[float, float]:
    """Compute two-sided and homozygote-deficit p-values by enumerating all allele pairings with exact fractions."""
    weights = {}
    for hom_alt in range(n_hom_alt + n_het // 2 + 1):
        het = n_het + 2 * (n_hom_alt - hom_alt)
        hom_ref = n_hom_ref - (n_hom_alt - hom_alt)
        if hom_ref >= 0:
            weights[hom_alt] = Fraction(
                2**het, factorial(hom_ref) * factorial(het) * factorial(hom_alt)
            )
    two_sided_weight = sum(
        weight for weight in weights.values() if weight <= weights[n_hom_alt]
    )
    lower_tail_weight = sum(
        weight for hom_alt, weight in weights.items() if hom_alt <= n_hom_alt
    )
    return float(two_sided_weight / sum(weights.values())), float(
        lower_tail_weight / sum(weights.values())
    )


def test_exact_test_matches_enumeration():
    for counts in [
        *product(range(7), repeat=3),
        (900, 300, 0),
        (500, 2, 500),
        (0, 400, 0),
    ]:
        assert exact_test(*counts) == pytest.approx(
            by_enumeration(*counts), rel=1e-9, abs=0
        )


def test_hardy_weinberg_covers_all_passing_autosomal_variants(spark, odd_study):
    passing_ids_sql = f"SELECT variant_id FROM variant_records WHERE len(filters) = 0 AND chrom IN {AUTOSOMES}"
    class_counts = collect_sorted_rows(
        run_sql(
            f"FROM ({cohort_sql.CLASS_COUNTS}) WHERE variant_id IN ({passing_ids_sql})",
            odd_study,
        )
    )
    expected = [row + by_enumeration(*row[2:5]) for row in class_counts]
    assert_same_rows(
        collect_sorted_rows(cohort.variant_hardy_weinberg(spark, odd_study)), expected
    )


def test_homozygote_deficit_covers_all_autosomal_genes(spark, odd_study):
    summary = collect_sorted_rows(run_sql(genes_sql.GENOME_SUMMARY, odd_study))
    expected = [
        row + by_enumeration(*row[2:5]) for row in summary if row[0] in AUTOSOMES
    ]
    assert_same_rows(
        collect_sorted_rows(burden.gene_homozygote_deficit(spark, odd_study)), expected
    )
