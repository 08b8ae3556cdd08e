"""Queries that fit models to a study: population structure, gene effects and prediction scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genetally.cluster import run_concurrently
from genetally.models import classifiers, clusters, logistic, mixed, pca
from genetally.models.covariates import has_sex, impute_and_clip_age
from genetally.models.sample_matrix import SampleMatrix
from genetally.operators.relatedness import assign_families
from genetally.plans.outputs import Outputs
from genetally.queries.common import genome_counts, find_study_related_pairs
from genetally.sources.tables import Study


def gene_matrix_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each shared sample onto the first two principal components of the 0/1/2 genotype matrix."""
    matrix = SampleMatrix.of(genome_counts(Study(spark, data_dir)))
    return pca.compute_component_scores(
        matrix, pca.compute_principal_components(matrix)
    )


def sample_ancestry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the shared samples into three clusters by LoF profile."""
    return clusters.cluster_samples(
        SampleMatrix.of(genome_counts(Study(spark, data_dir)))
    )


def gene_burden_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gene's effect on the log odds of being a case, adjusted for age and sex."""
    study = Study(spark, data_dir)
    counts = genome_counts(study)
    return logistic.estimate_gene_effects(counts, counts.samples.keep(study.traits))


def gene_burden_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene against case status, correcting for age, sex, ancestry, relatedness and low carrier counts.

    Uses all labelled shared samples. Ancestry is modelled with the first two principal components,
    and relatedness with families inferred from shared rare variants.
    """
    study = Study(spark, data_dir)
    counts = genome_counts(study)

    def compute_ancestry_pcs() -> tuple[SampleMatrix, DataFrame]:
        matrix = SampleMatrix.of(counts)
        return matrix, pca.compute_component_scores(
            matrix, pca.compute_principal_components(matrix)
        )

    (matrix, pc_scores_df), families_df = run_concurrently(
        spark,
        compute_ancestry_pcs,
        lambda: assign_families(
            find_study_related_pairs(study, counts.samples), counts.samples
        ),
    )
    labelled_samples_df = (
        study.traits.dropna(subset="is_case")
        .join(families_df, "s")
        .join(pc_scores_df, "s")
    )
    covariates = {
        "age": impute_and_clip_age(),
        "male": has_sex("M"),
        "pc1": col("pc1"),
        "pc2": col("pc2"),
    }
    return mixed.run_score_tests(
        counts.genes,
        matrix.genotypes,
        mixed.fit_null_model(labelled_samples_df, covariates),
    )


def case_risk_model(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Predict each shared sample's case risk and write test-set metrics to the `case_risk` report."""
    study = Study(spark, data_dir)
    result = classifiers.predict_case_risk(
        SampleMatrix.of(genome_counts(study)), study.traits
    )
    return _report_quality(result, "case_risk", Outputs(spark, output_prefix))


def variant_pass_model(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Predict the PASS probability of every variant, regardless of its filter status.

    Test-set metrics are written to the `variant_pass` report.
    """
    result = classifiers.predict_variant_pass(Study(spark, data_dir).variants)
    return _report_quality(result, "variant_pass", Outputs(spark, output_prefix))


def _report_quality(
    result: classifiers.ScoringResult, report_name: str, outputs: Outputs
) -> DataFrame:
    """Write the test-set metrics to a report and attach them to the score column as metadata."""
    metrics = {"n_test": result.n_test, "test_auc": result.test_auc}
    outputs.write_report(report_name, metrics)
    return result.rows.withMetadata(result.rows.columns[-1], metrics)
