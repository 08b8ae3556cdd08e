"""Per-gene burden test that is robust to relatedness, mixed ancestry and low carrier counts.

A single null logistic mixed model (no gene term) is fitted by marginal quasi-likelihood (Breslow and
Clayton, 1993), with fixed effects for the covariates and a random intercept per family whose variance is
estimated from the covariance of relatives' residuals. Each gene is then score-tested against it (Chen et
al., 2016). The normal approximation would overstate significance for genes with few carriers, so those
use an exact test, and the rest use a saddlepoint approximation (Dey et al., 2017).

With one intercept per family, the within-family precision matrix of the working residuals is
diag(weight) - shrinkage * weight * weight'. Every product with it therefore reduces to a grouped sum,
even when one family makes up much of the cohort.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    floor,
    get,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from genetally.cluster import materialize
from genetally.functions.general import alias_columns
from genetally.genome import GENE_KEY
from genetally.models.classifiers import with_probability
from genetally.models.covariates import clip
from genetally.models.saddlepoint import exact_two_sided_p, two_sided_p
from genetally.operators.joins import Lookup

log = logging.getLogger(__name__)

# Use the exact test up to this many carriers, where the distribution is too discrete to approximate.
EXACT_TEST_CARRIER_THRESHOLD = 20

# At a variance of 4, relatives with a risk of 0.5 would be perfectly correlated.
_MAX_FAMILY_VARIANCE = 3.0

# A small ridge penalty and a risk floor keep the fit finite if a covariate perfectly separates the cases.
_RIDGE_PENALTY = 1e-6
_MIN_RISK = 1e-6

# Carriers' fitted log odds are binned for the tail approximation, which bounds the number of groups per gene.
_BINS_PER_LOG_ODDS = 20

# Skip a gene if the covariates leave less than this fraction of its genotype variance unexplained.
_MIN_UNEXPLAINED_VARIANCE = 1e-6


@dataclass(frozen=True)
class NullModel:
    """The fitted model with no gene term.

    `samples` holds each sample's `risk`, `weight` and family `shrinkage`. The columns named in `weighed`
    hold the precision matrix times the intercept, each covariate and the working residual, in that order.
    `moments` holds the precision-weighted cross products of these terms.
    """

    samples: Lookup
    weighed: Sequence[str]
    moments: np.ndarray
    family_variance: float
    total_variance: float


def fit_null_model(
    samples_df: DataFrame, covariates: Mapping[str, Column]
) -> NullModel:
    """Fit the null model on samples with `s`, `is_case` and `family_id`, adding an intercept to `covariates`."""
    samples_df = materialize(
        samples_df.select("s", "family_id", "is_case", *alias_columns(**covariates)),
        "model-samples",
    )
    fitted = with_probability(
        samples_df,
        "risk",
        col("is_case"),
        list(covariates),
        LogisticRegression(regParam=_RIDGE_PENALTY),
    )
    fitted = materialize(
        fitted.withColumn("risk", clip(col("risk"), _MIN_RISK, 1 - _MIN_RISK)),
        "fitted-risks",
    )

    risk = col("risk")
    residual = col("is_case").cast("double") - risk
    variance = risk * (1 - risk)
    family_variance = _estimate_family_variance(fitted, residual, variance)
    weight = variance / (1 - family_variance * variance)
    terms = [lit(1.0), *map(col, covariates), residual / variance]

    family_sums = fitted.groupBy("family_id").agg(
        array(*(F.sum(weight * term) for term in terms)).alias("family_sums")
    )
    shrinkage = family_variance / (1 + family_variance * get("family_sums", 0))
    weighted_terms = {
        f"weighed_{j}": weight * (term - shrinkage * get("family_sums", j))
        for j, term in enumerate(terms)
    }
    with_family_sums = Lookup.stored(family_sums, "family-sums").join(
        fitted, ["family_id"], spread_by="s"
    )
    samples = Lookup.stored(
        with_family_sums.select(
            *fitted.columns,
            *alias_columns(weight=weight, shrinkage=shrinkage, **weighted_terms),
        ),
        "null-model",
    )
    cross_products = (
        F.sum(term * col(name)) for term in terms for name in weighted_terms
    )
    total_variance, *moments = (
        total or 0.0
        for total in samples.table.select(F.sum(variance), *cross_products).first()
    )
    return NullModel(
        samples,
        list(weighted_terms),
        np.reshape(moments, (len(terms), -1)),
        family_variance,
        total_variance,
    )


def run_score_tests(
    genes: DataFrame, genotypes: DataFrame, model: NullModel
) -> DataFrame:
    """Return each gene's `score`, its `variance`, the implied effect size `beta`, and the `p_value`.

    `p_normal` is the p-value under the normal approximation. Effect sizes and p-values are null if the
    null model fully explains a gene's genotype, for example when the gene has no carriers.
    """
    carriers = model.samples.join(genotypes, ["s"], spread_by="gene_symbol")
    score = col("score")
    variance = col("variance")
    usable_variance = when(
        variance > _MIN_UNEXPLAINED_VARIANCE * col("information"), variance
    )
    result_columns = alias_columns(
        n_samples=lit(model.samples.n_rows).cast("long"),
        **{
            name: zeroifnull(name)
            for name in ("n_carriers", "case_carriers", "score", "variance")
        },
        beta=score / usable_variance,
        standard_error=1 / sqrt(usable_variance),
        tails=_tail_probabilities(score / sqrt(usable_variance), model),
    )
    scores = materialize(_compute_scores(carriers, model), "gene-scores")
    carrier_lists = _build_carrier_lists(
        carriers,
        Lookup.of(
            scores.where(col("n_carriers") <= EXACT_TEST_CARRIER_THRESHOLD).select(
                *GENE_KEY
            )
        ),
    )
    test_inputs = genes.join(
        scores.join(_group_carriers_by_risk(carriers), GENE_KEY), GENE_KEY, "left"
    ).join(carrier_lists, GENE_KEY, "left")
    return (
        test_inputs.select(*GENE_KEY, *result_columns)
        .select("*", "tails.*")
        .drop("tails")
    )


def _estimate_family_variance(
    fitted: DataFrame, residual: Column, variance: Column
) -> float:
    """Estimate the random-intercept variance as relatives' outcome covariance over the product of their variances."""

    def sum_pairwise_products(value: Column) -> Column:
        return F.sum(value) ** 2 - F.sum(value**2)

    families = fitted.groupBy("family_id").agg(
        *alias_columns(
            size=count("*"),
            observed=sum_pairwise_products(residual),
            possible=sum_pairwise_products(variance),
        )
    )
    (ratio,) = (
        families.where(col("size") > 1)
        .select(try_divide(F.sum("observed"), F.sum("possible")))
        .first()
    )
    if ratio and ratio > _MAX_FAMILY_VARIANCE:
        message = "Relatives are more alike than the model allows: their variance is %.2f, but %g is used"
        log.warning(message, ratio, _MAX_FAMILY_VARIANCE)
    return min(max(ratio or 0.0, 0.0), _MAX_FAMILY_VARIANCE)


def _compute_scores(carriers: DataFrame, model: NullModel) -> DataFrame:
    """Compute the score and its variance for each gene with a carrier, after projecting out the covariates."""
    genotype = col("gt_lof")
    weight = col("weight")
    family_aggs = {
        "n_carriers": count("*"),
        "case_carriers": count_if("is_case"),
        "information": F.sum(weight * genotype**2)
        - F.max("shrinkage") * F.sum(weight * genotype) ** 2,
        **{name: F.sum(genotype * col(name)) for name in model.weighed},
    }
    *covariate_products, residual_product = map(col, model.weighed)
    inverse = np.linalg.pinv(model.moments[:-1, :-1], rcond=1e-10, hermitian=True)

    def linear_combination(coefficients: np.ndarray) -> Column:
        return sum(
            column * coefficient
            for column, coefficient in zip(covariate_products, coefficients.tolist())
        )

    explained_variance = sum(
        column * linear_combination(row)
        for column, row in zip(covariate_products, inverse)
    )
    return (
        carriers.groupBy(*GENE_KEY, "family_id")
        .agg(*alias_columns(**family_aggs))
        .groupBy(*GENE_KEY)
        .agg(*(F.sum(name).alias(name) for name in family_aggs))
        .withColumn(
            "score",
            residual_product - linear_combination(inverse @ model.moments[:-1, -1]),
        )
        .withColumn("variance", col("information") - explained_variance)
    )


def _group_carriers_by_risk(carriers: DataFrame) -> DataFrame:
    """Group each gene's carriers by genotype and risk bin, returning each group's genotype, mean risk and size."""
    risk = col("risk")
    return (
        carriers.groupBy(
            *GENE_KEY, "gt_lof", floor(F.log(risk / (1 - risk)) * _BINS_PER_LOG_ODDS)
        )
        .agg(array("gt_lof", avg(risk), count("*")).alias("risk_group"))
        .groupBy(*GENE_KEY)
        .agg(sort_array(collect_list("risk_group")).alias("risk_groups"))
    )


def _build_carrier_lists(carriers: DataFrame, rare_genes: Lookup) -> DataFrame:
    """Collect each rare gene's `carriers` as arrays of family index, genotype, risk and outcome."""
    family_index = dense_rank().over(Window.partitionBy(*GENE_KEY).orderBy("family_id"))
    return (
        rare_genes.join(carriers, GENE_KEY, "left_semi", spread_by="s")
        .withColumn(
            "carrier",
            array(family_index, "gt_lof", "risk", col("is_case").cast("double")),
        )
        .groupBy(*GENE_KEY)
        .agg(sort_array(collect_list("carrier")).alias("carriers"))
    )


def _tail_probabilities(z: Column, model: NullModel) -> Column:
    total_variance = model.total_variance
    family_variance = model.family_variance

    def compute_p_value(
        score: float, groups: np.ndarray, carriers: np.ndarray | None
    ) -> float:
        if math.isnan(score):
            return math.nan
        if carriers is None:
            return two_sided_p(score, np.stack(groups), total_variance)
        return exact_two_sided_p(np.stack(carriers), family_variance)

    @pandas_udf("p_normal DOUBLE, p_value DOUBLE")
    def p_values_udf(
        scores: pd.Series, groups: pd.Series, carriers: pd.Series
    ) -> pd.DataFrame:
        p_values = list(map(compute_p_value, scores, groups, carriers))
        return pd.DataFrame(
            {
                "p_normal": (scores.abs() / math.sqrt(2)).map(math.erfc),
                "p_value": p_values,
            }
        )

    return p_values_udf(z, "risk_groups", "carriers")
