"""Per-gene logistic regression of case status on the 0/1/2 genotype, adjusted for age and sex.

Samples with the same age, sex and genotype are interchangeable, so each regression needs only the counts
per stratum. Carriers are counted directly, and non-carrier counts are derived by subtracting from
the cohort totals. Each fit therefore uses at most a few hundred rows, regardless of cohort size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_if,
    lit,
    pandas_udf,
    sort_array,
)

from genetally.cluster import collect_bounded, repartition_by_keys
from genetally.errors import ConvergenceError
from genetally.functions.general import alias_columns
from genetally.genome import GENE_KEY
from genetally.models.covariates import age_in_decades, has_sex
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup

# Integer ages and two sexes yield about 200 strata.
MAX_STRATA = 100_000

_MAX_ITERATIONS = 200


def fit_ridge_logistic(
    design: np.ndarray, totals: np.ndarray, cases: np.ndarray
) -> np.ndarray:
    """Minimise the binomial negative log-likelihood plus half the squared L2 norm of the coefficients."""

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            totals @ np.logaddexp(0, logits)
            - cases @ logits
            + coefficients @ coefficients / 2
        )

    beta = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (totals * probabilities - cases) + beta
        hessian = design.T @ (
            design * (totals * probabilities * (1 - probabilities))[:, None]
        ) + np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-9:
            return beta - step
        while loss(beta - step) > loss(beta) * (1 + 1e-12):
            step /= 2
        beta -= step
    raise ConvergenceError(
        f"a logistic regression did not settle in {_MAX_ITERATIONS} Newton steps"
    )


def estimate_gene_effects(counts: GeneCounts, traits: DataFrame) -> DataFrame:
    """Estimate each gene's genotype coefficient `beta` from the samples in `traits` with a known label and age.

    The ridge penalty keeps the estimate finite when a gene's few carriers are all cases.
    """
    valid_traits = traits.dropna(subset=["is_case", "age_years"])
    covariates_lookup = Lookup.stored(
        valid_traits.select(
            "s", "is_case", *alias_columns(age=age_in_decades(), male=has_sex("M"))
        ),
        "covariates",
    )
    count_aggs = alias_columns(n=count("*"), n_cases=count_if("is_case"))
    strata = sorted(
        collect_bounded(
            covariates_lookup.table.groupBy("age", "male").agg(*count_aggs),
            MAX_STRATA,
            "ages and sexes",
        )
    )
    cohort = np.array(strata, float).reshape(-1, 4)
    index_by_stratum = {
        (stratum.age, stratum.male): index for index, stratum in enumerate(strata)
    }

    def estimate_beta(carrier_strata: np.ndarray) -> float:
        """Fit one gene. Cohort rows are (age, male, n, n_cases); carrier rows have an extra leading genotype."""
        carriers = np.stack(carrier_strata)
        non_carriers = cohort.copy()
        np.subtract.at(
            non_carriers[:, 2:],
            [index_by_stratum[age, male] for age, male in carriers[:, 1:3]],
            carriers[:, 3:],
        )
        genotype, age, male, totals, cases = np.vstack(
            [carriers, np.insert(non_carriers, 0, 0, axis=1)]
        ).T
        return fit_ridge_logistic(
            np.column_stack([np.ones(len(age)), genotype, age, male]), totals, cases
        )[1]

    @pandas_udf("double")
    def estimate_betas(strata_per_gene: pd.Series) -> pd.Series:
        return strata_per_gene.map(estimate_beta)

    carriers = covariates_lookup.join(counts.genotypes, ["s"], spread_by="gene_symbol")
    stratum_counts = carriers.groupBy(*GENE_KEY, "gt_lof", "age", "male").agg(
        *count_aggs
    )
    carrier_strata = sort_array(
        collect_list(array("gt_lof", "age", "male", "n", "n_cases"))
    )
    gene_effects = (
        repartition_by_keys(stratum_counts, *GENE_KEY)
        .groupBy(*GENE_KEY)
        .agg(*alias_columns(n_carriers=F.sum("n"), beta=estimate_betas(carrier_strata)))
    )
    n_samples = lit(covariates_lookup.n_rows).cast("long").alias("n_samples")
    return (
        counts.genes.join(gene_effects, GENE_KEY, "left")
        .select(*GENE_KEY, n_samples, "n_carriers", "beta")
        .fillna(0)
    )
