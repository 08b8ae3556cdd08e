"""Gene counts under stricter genotype calling rules, for sensitivity analysis against the defaults."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from genetally.functions.general import alias_columns
from genetally.functions.genotype import HOM_REF, gt_class_for_alleles, is_confident
from genetally.operators.calls import (
    join_distinct_calls,
    classify_calls,
    has_gt_class,
    select_informative_calls,
)
from genetally.operators.cohort import Cohort
from genetally.operators.counts import GeneCounts, count_sites, aggregate_calls
from genetally.operators.joins import Lookup


def count_confident_calls(
    pairs: Lookup, calls: DataFrame, samples: Cohort
) -> GeneCounts:
    """Compute gene counts, masking calls with low or unknown depth or quality, including hom-ref calls.

    The tallies also include `n_masked`, the number of defined calls that were set to missing.
    """
    confident = is_confident(col("dp"), col("gq"))
    masking_cols = alias_columns(
        gt_class=when(confident, col("gt_class")),
        masked=~confident & ~has_gt_class(None),
    )
    masked_calls = classify_calls(calls, "dp", "gq").select(
        "variant_id", "s", *masking_cols
    )
    joined_calls = join_distinct_calls(
        masked_calls.where(~has_gt_class(HOM_REF)), pairs, samples
    )
    return GeneCounts(
        count_sites(pairs.table),
        aggregate_calls(joined_calls, count_if("masked").alias("n_masked")),
        samples,
    )


def count_lof_allele_calls(
    pairs: Lookup, calls: DataFrame, samples: Cohort
) -> GeneCounts:
    """Count only each pair's `lof_alleles`, so a non-LoF allele at the same site does not make a sample a carrier."""
    lof_gt_class = when(
        ~has_gt_class(None), gt_class_for_alleles(col("gt"), col("lof_alleles"))
    )
    joined_calls = join_distinct_calls(
        select_informative_calls(calls, "gt"), pairs, samples
    ).withColumn("gt_class", lof_gt_class)
    return GeneCounts(count_sites(pairs.table), aggregate_calls(joined_calls), samples)
