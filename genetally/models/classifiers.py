"""Classifiers that predict a sample's case risk and a variant's probability of passing the filters."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    substring,
    when,
    zip_with,
)

from genetally.functions.general import alias_columns
from genetally.functions.genotype import is_pass
from genetally.models.covariates import (
    PLAUSIBLE_AGE_RANGE,
    clip,
    has_sex,
    impute_and_clip_age,
)
from genetally.models.sample_matrix import SampleMatrix

log = logging.getLogger(__name__)

# Linear spline knots for each site quality metric. The effect is constant beyond the boundary knots.
SITE_KNOTS = {
    "qual": (0, 30, 100, 300, 1000, 10000),
    "info_qd": (0, 2, 5, 10, 15, 40),
    "info_mq": (0, 40, 50, 55, 58, 70),
}


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the ROC AUC on the `n_test` test rows. The AUC is None unless they include both classes."""

    rows: DataFrame
    n_test: int
    test_auc: float | None


def predict_case_risk(
    matrix: SampleMatrix,
    traits: DataFrame,
    age_range: tuple[float, float] = PLAUSIBLE_AGE_RANGE,
) -> ScoringResult:
    """Score every sample from its 0/1/2 dosages, age and sex. Ids ending in 0 or 1 are held out.

    Few genes are predictive, so the elastic net penalty is mostly L1. It scales with the largest
    correlation expected by chance for this number of genes, so it shrinks as the cohort grows.
    Ages are clipped to `age_range`.
    """
    covariates = {
        "age": impute_and_clip_age(age_range),
        "male": has_sex("M"),
        "female": has_sex("F"),
    }
    split = _data_split(col("is_case"), held_out=substring("s", -1, 1).isin("0", "1"))
    # Repeat each gene index by its dosage so CountVectorizer builds the sparse vector without leaving the JVM.
    tokens = flatten(
        zip_with(
            "genes",
            "dosages",
            lambda gene, dosage: array_repeat(gene.cast("string"), dosage),
        )
    )
    vocabulary = [str(gene) for gene in range(max(matrix.n_genes, 1))]
    samples = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "genotypes"
    ).transform(
        matrix.rows.join(traits, "s", "left").select(
            "s", "is_case", split, *alias_columns(tokens=tokens, **covariates)
        )
    )
    penalty = 0.2 * math.sqrt(
        2 * math.log(len(vocabulary) + len(covariates)) / max(matrix.n_samples, 1)
    )
    estimator = LogisticRegression(regParam=penalty, elasticNetParam=0.9, tol=1e-4)
    return _fit_and_evaluate(
        samples, "s", "is_case", ["genotypes", *covariates], estimator, "risk"
    )


def predict_variant_pass(
    variants: DataFrame, site_knots: Mapping[str, Sequence[float]] = SITE_KNOTS
) -> ScoringResult:
    """Score every variant from its site quality metrics.

    Each metric's effect is piecewise linear between its `site_knots`, with values clipped to the boundary knots.
    Positions divisible by 5 are held out, so records at the same locus never leak across the train/test split.
    """
    features = {}
    for metric, knots in site_knots.items():
        is_finite = F.abs(metric) < math.inf
        features[f"{metric}_unknown"] = when(is_finite, 0.0).otherwise(1.0)
        for low, high in pairwise(knots):
            features[f"{metric}_{high}"] = when(
                is_finite, clip(col(metric), low, high) - low
            ).otherwise(0.0)
    label = when(isnotnull("filters"), is_pass())
    split = _data_split(label, held_out=col("pos") % 5 == 0)
    sites = variants.select(
        "variant_id", split, *alias_columns(is_pass=label, **features)
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    return _fit_and_evaluate(
        sites, "variant_id", "is_pass", list(features), estimator, "pass_score"
    )


def with_probability(
    df: DataFrame,
    output_column: str,
    label: Column,
    features: Sequence[str],
    estimator: LogisticRegression,
) -> DataFrame:
    """Fit on rows with a non-null `label`, and add the positive-class probability to all rows as `output_column`.

    Falls back to the Laplace-smoothed base rate if the training data does not include both classes.
    """
    n_positive, n_labelled = df.select(count_if(label), count(label)).first()
    if n_positive in (0, n_labelled):
        return df.withColumn(output_column, lit((n_positive + 1) / (n_labelled + 2)))
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    model = estimator.fit(
        assembled.where(label.isNotNull()).withColumn("label", label.cast("double"))
    )
    return model.transform(assembled).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def _data_split(label: Column, held_out: Column) -> Column:
    return (
        when(label.isNull(), "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
        .alias("data_split")
    )


def _fit_and_evaluate(
    df: DataFrame,
    id_column: str,
    label_column: str,
    features: Sequence[str],
    estimator: LogisticRegression,
    output_column: str,
) -> ScoringResult:
    split = col("data_split")
    scored = with_probability(
        df,
        output_column,
        when(split == "train", col(label_column)),
        features,
        estimator,
    )
    n_positive, n_test = (
        df.where(split == "test").select(count_if(label_column), count("*")).first()
    )
    auc = None
    if 0 < n_positive < n_test:
        test_rows = scored.where(split == "test").withColumn(
            "label", col(label_column).cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=output_column).evaluate(
            test_rows
        )
    log.info("%s: AUC on %d test rows: %s", output_column, n_test, auc)
    return ScoringResult(
        scored.select(id_column, label_column, "data_split", output_column), n_test, auc
    )
