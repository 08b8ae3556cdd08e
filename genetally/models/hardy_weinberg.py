"""Exact tests of Hardy-Weinberg equilibrium (Wigginton et al., 2005).

The tests compare the observed heterozygote count with its distribution under random mating, conditional
on the allele counts. An excess suggests homozygote depletion; a deficit suggests inbreeding,
population stratification or allelic dropout.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from genetally.cluster import materialize, repartition_by_keys
from genetally.operators.joins import Lookup

# Treat probabilities that differ only by floating-point error as ties.
_TIE_TOLERANCE_FACTOR = 1 + 1e-7


def exact_test(n_hom_ref: int, n_het: int, n_hom_alt: int) -> tuple[float, float]:
    """Return the two-sided p-value and the one-sided p-value for a homozygote deficit."""
    het_counts = np.arange(
        n_het % 2, n_het + 2 * min(n_hom_ref, n_hom_alt) + 1, 2, dtype=float
    )
    hom_reduction = (het_counts[:-1] - n_het) / 2
    probability_ratios = (
        4
        * (n_hom_ref - hom_reduction)
        * (n_hom_alt - hom_reduction)
        / ((het_counts[:-1] + 1) * (het_counts[:-1] + 2))
    )
    log_weights = np.concatenate([[0], np.cumsum(np.log(probability_ratios))])
    weights = np.exp(log_weights - log_weights.max())
    observed_index = n_het // 2
    return (
        weights[weights <= weights[observed_index] * _TIE_TOLERANCE_FACTOR].sum()
        / weights.sum(),
        weights[observed_index:].sum() / weights.sum(),
    )


def with_exact_tests(
    df: DataFrame, hom_ref: str, het: str, hom_alt: str, *, spread_by: str
) -> DataFrame:
    """Add the two-sided `p_equilibrium` and one-sided `p_hom_deficit`, computed from three genotype count columns.

    Most variants are rare and share their counts with many others, so each distinct combination is tested
    once. To mitigate join skew, `spread_by` should name a column that varies among rows with the same counts.
    """

    @pandas_udf("p_equilibrium DOUBLE, p_hom_deficit DOUBLE")
    def compute_p_values(genotype_counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [exact_test(*counts) for counts in genotype_counts.itertuples(index=False)]
        )

    materialized = materialize(df, "genotype-counts")
    count_columns = [hom_ref, het, hom_alt]
    p_values = repartition_by_keys(
        materialized.select(*count_columns).distinct(), *count_columns
    ).withColumn("tests", compute_p_values(struct(*count_columns)))
    joined = Lookup.stored(p_values, "exact-tests").join(
        materialized, count_columns, spread_by=spread_by
    )
    return joined.select(*materialized.columns, "tests.*")
