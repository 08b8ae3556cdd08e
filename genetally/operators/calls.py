"""Operations on genotype calls, the entries of the sparse variant-by-sample matrix.

A listed sample with no row is implicitly hom-ref, so only het, hom-alt and missing calls are shuffled.
Hom-ref counts are derived by subtraction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when, zeroifnull

from genetally.cluster import run_concurrently
from genetally.functions.genotype import HET, HOM_ALT, HOM_REF, gt_class
from genetally.operators.cohort import Cohort, ListedSamples
from genetally.operators.joins import Lookup

CALL_COUNT_COLUMNS = ["n_het", "n_hom_alt", "n_missing"]


def has_gt_class(value: int | None) -> Column:
    """Check whether a call's `gt_class` equals `value`. `None` matches missing calls."""
    return col("gt_class").eqNullSafe(value)


def is_carrier_call() -> Column:
    """Check whether a call is het or hom-alt."""
    return col("gt_class") > HOM_REF


def classify_calls(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each call's `variant_id`, `s` and derived `gt_class`, plus any `extra_columns`."""
    return calls.select(
        "variant_id", "s", *extra_columns, gt_class(col("gt")).alias("gt_class")
    )


def select_informative_calls(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Classify calls and keep the het, hom-alt and missing ones. An absent row already implies hom-ref."""
    return classify_calls(calls, *extra_columns).where(~has_gt_class(HOM_REF))


def select_carrier_calls(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Classify calls and keep the het and hom-alt ones."""
    return classify_calls(calls, *extra_columns).where(is_carrier_call())


def join_calls_to_variants(
    calls: DataFrame, variants: Lookup, samples: Cohort
) -> DataFrame:
    """Join calls to `variants` and filter to the cohort's samples, keeping duplicates.

    The variant join runs first because it is the most selective. `calls` may be a streaming DataFrame.
    """
    join_key = ["variant_id"]
    matched_calls = variants.join(
        variants.possible_matches(calls, join_key), join_key, spread_by="s"
    )
    return samples.keep(matched_calls, spread_by="variant_id")


def join_distinct_calls(
    calls: DataFrame, variants: Lookup, samples: Cohort
) -> DataFrame:
    """Apply `join_calls_to_variants` and deduplicate the result.

    Deduplication shuffles by variant and sample, which also evens out skew from a hot variant, sample or gene.
    """
    return join_calls_to_variants(calls, variants, samples).distinct()


def with_call_counts(
    variants: DataFrame, matched_calls: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `CALL_COUNT_COLUMNS`, aggregated from `matched_calls` by `keys`."""
    counts = (
        count_if(has_gt_class(value)).alias(name)
        for name, value in zip(CALL_COUNT_COLUMNS, (HET, HOM_ALT, None))
    )
    return variants.join(
        matched_calls.groupBy(*keys).agg(*counts), list(keys), "left"
    ).fillna(0, CALL_COUNT_COLUMNS)


def count_genotype_classes(
    variants: DataFrame, calls: DataFrame, samples: ListedSamples
) -> DataFrame:
    """Count hom-ref, het, hom-alt and missing samples for each variant, on all contigs."""
    variant_lookup, samples, sample_counts = run_concurrently(
        calls.sparkSession,
        lambda: Lookup.of(variants.select("variant_id", "chrom")),
        samples.indexed,
        lambda: Lookup.stored(samples.sizes(), "list-sizes"),
    )
    call_counts = with_call_counts(
        variant_lookup.table,
        join_distinct_calls(select_informative_calls(calls), variant_lookup, samples),
        ["variant_id"],
    )
    n_hom_ref = zeroifnull("n_samples") - sum(map(col, CALL_COUNT_COLUMNS))
    with_sample_counts = sample_counts.join(
        call_counts, ["chrom"], "left", spread_by="variant_id"
    )
    return with_sample_counts.select(
        "variant_id", "chrom", n_hom_ref.alias("n_hom_ref"), *CALL_COUNT_COLUMNS
    )


def find_orphan_calls(
    calls: DataFrame, variants: DataFrame, samples: ListedSamples
) -> DataFrame:
    """Find calls that reference an unknown variant or an unlisted sample."""
    variant_lookup, samples = run_concurrently(
        calls.sparkSession,
        lambda: Lookup.of(variants.select("variant_id", "chrom")),
        samples.indexed,
    )
    calls_with_chrom = variant_lookup.join(
        calls.select("variant_id", "s"), ["variant_id"], "left", spread_by="s"
    )
    reason = when(isnull("chrom"), "unknown_variant").otherwise("unlisted_sample")
    return (
        samples.with_listed_flag(calls_with_chrom, spread_by="variant_id")
        .where(~col("listed"))
        .groupBy("variant_id", "s", "chrom", reason.alias("reason"))
        .agg(count("*").alias("n_rows"))
    )
