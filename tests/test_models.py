"""Model tests on simulated cohorts, using dense linear algebra references and held-out accuracy."""

import math
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    sequence,
    size,
    spark_partition_id,
    when,
)

from genetally.models import (
    classifiers,
    clusters,
    co_carriers,
    logistic,
    mixed,
    pca,
    saddlepoint,
)
from genetally.models.covariates import impute_and_clip_age
from genetally.models.sample_matrix import SampleMatrix
from genetally.operators.cohort import SharedSamples
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup
from genetally.plans.outputs import Outputs
from genetally.queries import genes_sql, learning
from tests.studies import write_study
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    run_sql,
    create_session_with_settings,
    create_df,
)


def sample_id(number: int) -> str:
    return f"S{number:05d}"


def make_gene_symbol(number: int) -> str:
    return f"G{number:04d}"


def to_gene_counts(spark, dense: np.ndarray) -> GeneCounts:
    """Convert a sample-by-gene genotype matrix with values 0, 1 and 2 to GeneCounts."""
    entries = zip(*np.nonzero(dense), dense[dense > 0])
    count_rows = [
        ("1", make_gene_symbol(j), sample_id(i), int(g == 2), int(g == 1), 0)
        for i, j, g in entries
    ]
    samples_df = create_df(
        spark, [(sample_id(i), i) for i in range(len(dense))], "s col_pos"
    )
    return GeneCounts(
        create_df(
            spark,
            [("1", make_gene_symbol(j), 1) for j in range(dense.shape[1])],
            "chrom gene_symbol n_variants",
        ),
        create_df(
            spark, count_rows, "chrom gene_symbol s num_hom_alt num_het num_missing"
        ),
        SharedSamples(Lookup.of(samples_df)),
    )


def collect_column_arrays(df, sort_key: str, *columns: str) -> np.ndarray:
    return np.array(
        [row[1:] for row in collect_sorted_rows(df, sort_key, *columns)], float
    ).T


def expit(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


@dataclass(frozen=True)
class Population:
    """Simulated cohort with three ancestries and families of four. Gene 0 increases risk; the last gene has no carriers."""

    dense: np.ndarray
    ancestry: np.ndarray
    family: np.ndarray
    age: np.ndarray
    male: np.ndarray
    is_case: np.ndarray

    def traits(self, spark):
        sexes = np.where(self.male, "M", "F")
        columns = (
            values.tolist()
            for values in (self.age, sexes, self.is_case, self.family, self.ancestry)
        )
        rows = zip(map(sample_id, range(len(self.age))), *columns)
        return create_df(spark, rows, "s age_years sex is_case family_id ancestry")


@pytest.fixture(scope="module")
def people() -> Population:
    rng = np.random.default_rng(0)
    n_samples = 1600
    n_genes = 120
    family = np.arange(n_samples) // 4
    ancestry = family % 3
    frequencies = rng.beta(0.5, 4, (3, n_genes))
    frequencies[:, 0], frequencies[:, -1] = 0.2, 0
    inherited_alleles = (
        rng.random((n_samples // 4, n_genes))[family] < frequencies[ancestry]
    )
    dense = inherited_alleles + rng.binomial(1, frequencies[ancestry])
    age = rng.integers(40, 70, n_samples)
    is_male = rng.random(n_samples) < 0.5
    family_effect = 1.5 * rng.standard_normal(n_samples // 4)[family]
    log_odds = (
        -2
        + 2 * dense[:, 0]
        + (age - 55) / 10
        + 0.4 * is_male
        + 1.5 * (ancestry == 0)
        + family_effect
    )
    return Population(
        dense, ancestry, family, age, is_male, rng.random(n_samples) < expit(log_odds)
    )


@pytest.fixture(scope="module")
def counts(spark, people) -> GeneCounts:
    return to_gene_counts(
        create_session_with_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
        ),
        people.dense,
    )


@pytest.fixture(scope="module")
def matrix(counts) -> SampleMatrix:
    return SampleMatrix.of(counts)


def test_pca_scores_match_dense_svd(people, matrix):
    components = pca.compute_principal_components(matrix)
    scores = collect_column_arrays(
        pca.compute_component_scores(matrix, components), "s", "pc1", "pc2"
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        people.dense - people.dense.mean(axis=0), full_matrices=False
    )
    for actual, expected in zip(scores, (left_vectors * singular_values).T):
        np.testing.assert_allclose(
            actual * np.sign(actual @ expected), expected, atol=1e-4
        )


def test_pca_eigenvalues_match_numpy_on_wide_random_matrix(spark):
    dense = (np.random.default_rng(0).random((400, 5000)) < 0.02).astype(int)
    wide_matrix = SampleMatrix.of(to_gene_counts(spark, dense))
    centred = dense - dense.mean(axis=0)
    assert wide_matrix.n_genes > 4990
    np.testing.assert_allclose(
        pca.compute_principal_components(wide_matrix).scatter,
        np.linalg.eigvalsh(centred @ centred.T)[:-3:-1],
    )


def test_clustering_recovers_ancestry_groups(people, matrix):
    cluster_ids, distances = collect_column_arrays(
        clusters.cluster_samples(matrix), "s", "cluster_id", "distance"
    )
    centroids = np.stack(
        [people.dense[cluster_ids == k].mean(axis=0) for k in range(3)]
    )
    centroid_distances = np.linalg.norm(people.dense[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances,
        centroid_distances[np.arange(len(cluster_ids)), cluster_ids.astype(int)],
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.99
    assert sum(
        np.bincount(people.ancestry[cluster_ids == k]).max() for k in range(3)
    ) > 0.97 * len(cluster_ids)


@pytest.mark.parametrize(
    "rows", [[[1, 0]] * 3, [[0, 0]] * 5 + [[1, 2]], [[0, 0]] * 30 + [[1, 1], [2, 2]]]
)
def test_degenerate_matrix_has_one_cluster_per_distinct_row_and_no_second_component(
    spark, rows
):
    degenerate_matrix = SampleMatrix.of(to_gene_counts(spark, np.array(rows)))
    cluster_ids, distances = collect_column_arrays(
        clusters.cluster_samples(degenerate_matrix), "s", "cluster_id", "distance"
    )
    assert len(set(cluster_ids)) == len(np.unique(rows, axis=0))
    assert not distances.any()
    assert (
        not pca.compute_principal_components(degenerate_matrix).directions[:, 1].any()
    )


def test_co_carrier_counts_match_dense_product_across_tiles(people, matrix):
    pair_counts = np.triu(np.sign(people.dense).T @ np.sign(people.dense), 1)
    expected = sort_rows(
        (make_gene_symbol(a), make_gene_symbol(b), pair_counts[a, b])
        for a, b in np.argwhere(pair_counts >= 2)
    )
    assert (
        collect_sorted_rows(
            co_carriers.find_co_carried_genes(matrix, tile_genes=7),
            "gene_a",
            "gene_b",
            "n_both",
        )
        == expected
    )


def test_gene_tiles_stay_sparse_and_distribute_skewed_sample_across_partitions(spark):
    genes = when(col("id") == 0, sequence(lit(0), lit(15_999))).otherwise(
        array("id", col("id") + 1)
    )
    tiles_df = co_carriers.build_gene_tiles(
        spark.range(10_000).select(col("id").alias("s"), genes.alias("genes")), 256
    )
    partition_counts_df = tiles_df.groupBy(col("s") == 0, spark_partition_id()).agg(
        F.sum(size("firsts") * size("seconds"))
    )
    regular_counts, skewed_counts = (
        [
            n_pairs
            for is_skewed, _, n_pairs in collect_sorted_rows(partition_counts_df)
            if is_skewed == select_skewed
        ]
        for select_skewed in (False, True)
    )
    assert (
        sum(regular_counts) == 4 * 9_999 and max(skewed_counts) < sum(skewed_counts) / 6
    )


def test_gene_effects_match_dense_logistic_regression(spark, people, counts):
    def fit_reference_beta(genotype: np.ndarray) -> float:
        design = np.column_stack(
            [np.ones(len(genotype)), genotype, (people.age - 55) / 10, people.male]
        )
        coefficients = np.zeros(4)
        for _ in range(25):
            risk = expit(design @ coefficients)
            hessian = design.T * (risk * (1 - risk)) @ design + np.eye(4)
            coefficients -= np.linalg.solve(
                hessian, design.T @ (risk - people.is_case) + coefficients
            )
        return coefficients[1]

    effects_df = logistic.estimate_gene_effects(counts, people.traits(spark))
    n_samples, n_carriers, beta = collect_column_arrays(
        effects_df, "gene_symbol", "n_samples", "n_carriers", "beta"
    )
    np.testing.assert_allclose(
        beta, [fit_reference_beta(genotype) for genotype in people.dense.T], atol=1e-9
    )
    np.testing.assert_array_equal(n_carriers, np.count_nonzero(people.dense, axis=0))
    assert set(n_samples) == {len(people.dense)} and beta[-1] == 0


def test_mixed_model_matches_dense_reference_without_inflation(
    spark, people, counts, matrix
):
    covariates = {
        "age": impute_and_clip_age(),
        "first": (col("ancestry") == 0).cast("double"),
        "constant": lit(0.0),
    }
    model = mixed.fit_null_model(people.traits(spark), covariates)
    results_df = mixed.run_score_tests(counts.genes, matrix.genotypes, model)
    score, variance, p_value = collect_column_arrays(
        results_df, "gene_symbol", "score", "variance", "p_value"
    )

    (risk,) = collect_column_arrays(model.samples.table, "s", "risk")
    bernoulli_variance = risk * (1 - risk)
    covariance = model.family_variance * (people.family[:, None] == people.family)
    np.fill_diagonal(covariance, 1 / bernoulli_variance)
    precision = np.linalg.inv(covariance)
    design = np.column_stack([np.ones(len(risk)), people.age, people.ancestry == 0])
    projection = precision - precision @ design @ np.linalg.solve(
        design.T @ precision @ design, design.T @ precision
    )
    np.testing.assert_allclose(
        score,
        people.dense.T @ projection @ ((people.is_case - risk) / bernoulli_variance),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        variance, np.diag(people.dense.T @ projection @ people.dense), atol=1e-6
    )

    assert model.family_variance > 0.3
    assert p_value[0] < 1e-12 and np.isnan(p_value[-1])
    assert 0.75 < np.nanmean(score[1:-1] ** 2 / variance[1:-1]) < 1.25


def test_mixed_model_controls_false_positives_for_rare_genes_in_related_samples(spark):
    rng = np.random.default_rng(1)
    n_samples = 20_000
    n_genes = 1000
    family = np.arange(n_samples) // 4
    age = rng.integers(40, 70, n_samples)
    is_case = rng.random(n_samples) < expit(
        -2.5 + (age - 55) / 10 + 1.5 * rng.standard_normal(n_samples)[family]
    )
    dense = np.zeros((n_samples, n_genes), np.int8)
    for gene in range(n_genes):
        carrier_pool = (
            4 * rng.integers(n_samples // 4) + np.arange(4) if gene % 2 else n_samples
        )
        dense[rng.choice(carrier_pool, 1 + gene % 3, replace=False), gene] = 1
    cohort = Population(dense, family * 0, family, age, age > 0, is_case)
    rare_counts = to_gene_counts(spark, dense)
    model = mixed.fit_null_model(cohort.traits(spark), {"age": impute_and_clip_age()})
    (p_value,) = collect_column_arrays(
        mixed.run_score_tests(rare_counts.genes, rare_counts.genotypes, model),
        "gene_symbol",
        "p_value",
    )
    assert p_value.min() > 1e-6 and np.mean(p_value < 0.05) <= 0.07

    (risk,), carrier_indexes = collect_column_arrays(
        model.samples.table, "s", "risk"
    ), dense[:, ::3].argmax(axis=0)
    outcome_probability = np.where(is_case, risk, 1 - risk)[carrier_indexes]
    np.testing.assert_allclose(
        p_value[::3], np.where(outcome_probability < 0.5, outcome_probability, 1)
    )


def test_exact_p_value_downweights_related_cases():
    unrelated, related = (
        np.array([[0, 1, 0.1, 1], [family_id, 1, 0.1, 1]]) for family_id in (1, 0)
    )
    assert saddlepoint.exact_two_sided_p(unrelated, 2.0) == pytest.approx(0.01)
    assert saddlepoint.exact_two_sided_p(related, 0.0) == pytest.approx(0.01)
    assert 0.02 < saddlepoint.exact_two_sided_p(related, 2.0) < 0.1


@pytest.mark.parametrize(
    "total_weight", [2.7, 1000.0], ids=["only carriers", "many others"]
)
def test_out_of_range_score_returns_probability_of_most_extreme_carrier_outcome(
    total_weight,
):
    groups = np.array([[1, 0.1, 25], [2, 0.1, 5]])
    expected_p = 0.1**30 if total_weight > 3 else 0.9**25 * 0.1**5
    assert saddlepoint.two_sided_p(40, groups, total_weight) == pytest.approx(
        expected_p, rel=1e-9, abs=0
    )


def test_null_model_warns_on_excessive_within_family_correlation(spark, caplog):
    concordant_pairs_df = create_df(
        spark,
        [(sample_id(i), i // 2, i < 20) for i in range(200)],
        "s family_id is_case",
    )
    mixed.fit_null_model(concordant_pairs_df, {"constant": lit(0.0)})
    assert "more alike than the model allows" in caplog.text


def test_saddlepoint_approximates_exact_tail_where_normal_approximation_fails():
    n_carriers, n_cases, risk = 20, 4, 0.01
    z = (n_cases - n_carriers * risk) / math.sqrt(n_carriers * risk * (1 - risk))
    binomial_pmf = [
        math.comb(n_carriers, k) * risk**k * (1 - risk) ** (n_carriers - k)
        for k in range(n_carriers + 1)
    ]
    p_value = saddlepoint.two_sided_p(
        z, np.array([[1, risk, n_carriers]]), 10**6 * risk * (1 - risk)
    )
    assert (
        math.erfc(z / math.sqrt(2))
        < 1e-15
        < sum(binomial_pmf[n_cases + 1 :])
        < p_value
        < sum(binomial_pmf[n_cases:])
    )


def test_case_risk_is_accurate_on_held_out_samples_without_label_leakage(
    spark, people, matrix
):
    traits_df = people.traits(spark)
    predictions = classifiers.predict_case_risk(matrix, traits_df)
    risk, is_case = collect_column_arrays(
        predictions.rows.where(col("data_split") == "test"), "s", "risk", "is_case"
    )
    assert len(risk) == len(people.dense) / 5
    assert compute_roc_auc(risk, is_case) > 0.75
    assert predictions.test_auc == pytest.approx(compute_roc_auc(risk, is_case))

    flipped_label_predictions = classifiers.predict_case_risk(
        matrix,
        traits_df.withColumn("is_case", col("is_case") != col("s").rlike("[01]$")),
    )
    np.testing.assert_allclose(
        collect_column_arrays(flipped_label_predictions.rows, "s", "risk"),
        collect_column_arrays(predictions.rows, "s", "risk"),
        atol=1e-6,
    )


def test_pass_scores_are_accurate_on_held_out_variants(spark):
    rng, n_variants = np.random.default_rng(0), 3000
    quality_by_depth = rng.uniform(0, 20, n_variants)
    mapping_quality = rng.uniform(30, 70, n_variants)
    pass_mask = (quality_by_depth + rng.normal(0, 1, n_variants) > 4) & (
        mapping_quality > 40
    )
    rows = zip(
        range(n_variants),
        range(n_variants),
        quality_by_depth,
        mapping_quality,
        [[] if is_pass else ["LowQual"] for is_pass in pass_mask],
    )
    variants_df = create_df(
        spark, rows, "variant_id pos info_qd info_mq filters"
    ).withColumn("qual", lit(math.nan))
    held_out_df = classifiers.predict_variant_pass(variants_df).rows.where(
        col("data_split") == "test"
    )
    assert (
        compute_roc_auc(
            *collect_column_arrays(held_out_df, "variant_id", "pass_score", "is_pass")
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "query", [learning.case_risk_model, learning.variant_pass_model]
)
def test_classifier_scores_all_edge_case_rows_and_reports_metrics(
    spark, odd_study, tmp_path, query
):
    predictions_df = query(spark, odd_study, output_prefix=str(tmp_path))
    rows = collect_sorted_rows(predictions_df)
    report = Outputs(spark, str(tmp_path)).read_report(
        query.__name__.removesuffix("_model")
    )
    held_out = np.array(
        [(score, label) for _, label, split, score in rows if split == "test"]
    )
    assert report == {
        "n_test": len(held_out),
        "test_auc": pytest.approx(compute_roc_auc(*held_out.T)),
    }
    assert predictions_df.schema[-1].metadata == report
    assert {split for _, _, split, _ in rows} == {"train", "test", "unlabelled"}
    assert all(
        0 <= score <= 1 and (label is None) == (split == "unlabelled")
        for _, label, split, score in rows
    )


@pytest.mark.parametrize(
    "query", [learning.gene_burden_logistic, learning.gene_burden_mixed_model]
)
def test_burden_model_covers_all_genes_in_edge_case_study(spark, odd_study, query):
    results = query(spark, odd_study).toArrow()
    genes = run_sql(genes_sql.GENOME_SUMMARY, odd_study)
    assert collect_sorted_rows(results, "chrom", "gene_symbol") == collect_sorted_rows(
        genes, "chrom", "gene_symbol"
    )
    assert all(
        beta is None or math.isfinite(beta) for beta in results["beta"].to_pylist()
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.sample_ancestry_clusters,
        learning.gene_burden_mixed_model,
        learning.case_risk_model,
    ],
)
def test_empty_study_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_study(tmp_path, {})).collect() == []
