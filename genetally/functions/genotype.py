"""Column expressions for genotype calls and related site-level fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    split,
    transform,
    when,
)

# The values of `gt_class`, which is null for a missing call, and of the per-gene genotype `gt_lof`.
HOM_REF, HET, HOM_ALT = 0, 1, 2

# Minimum read depth and genotype quality for a confident call.
MIN_DEPTH, MIN_QUALITY = 10, 20


def gt_class(gt: Column) -> Column:
    """Classify a haploid or diploid call as hom-ref, het or hom-alt. Return null for anything else.

    Two different alleles are het even if both are alternate alleles, a haploid alternate allele is
    hom-alt, and a half call such as `./1` is missing. The first four branches are only a fast path
    that skips regex matching for the most common GT strings.
    """
    return (
        when(gt.isin("0/1", "0|1", "1|0"), HET)
        .when(gt.contains("."), None)
        .when(gt.isin("0/0", "0|0"), HOM_REF)
        .when(gt.isin("1/1", "1|1"), HOM_ALT)
        .when(gt.rlike(r"^0+([/|]0+)?\z"), HOM_REF)
        .when(gt.rlike(r"^0*([1-9][0-9]*)([/|]0*\1)?\z"), HOM_ALT)
        .when(gt.rlike(r"^[0-9]+[/|][0-9]+\z"), HET)
    )


def gt_class_for_alleles(gt: Column, allele_indexes: Column) -> Column:
    """Classify a non-missing call, treating only `allele_indexes` as alternate alleles."""
    allele_matches = transform(
        split(gt, "[/|]"),
        lambda index: array_contains(allele_indexes, index.try_cast("int")).eqNullSafe(
            True
        ),
    )
    return (
        when(array_min(allele_matches), HOM_ALT)
        .when(array_max(allele_matches), HET)
        .otherwise(HOM_REF)
    )


def is_confident(depth: Column, quality: Column) -> Column:
    """Return whether a call meets the depth and quality thresholds; false if either value is null."""
    return ((depth >= MIN_DEPTH) & (quality >= MIN_QUALITY)).eqNullSafe(True)


def gene_genotype(num_hom_alt: Column, num_het: Column) -> Column:
    """Return a sample's gene-level 0/1/2 genotype: its highest genotype class in the gene, defaulting to 0."""
    return when(num_hom_alt > 0, HOM_ALT).when(num_het > 0, HET).otherwise(HOM_REF)


def is_pass(filters: Column | str = "filters") -> Column:
    """Return whether the filter list is empty (PASS). Null means filters were not applied and does not pass."""
    return array_size(filters).eqNullSafe(0)


def join_alleles(alleles: Column | str = "alleles") -> Column:
    return array_join(alleles, ",")
