import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from genetally.llm import corpus, queries
from genetally.llm.factorization_machine import FactorizationMachine, SparseRows
from genetally.llm.quality_classifier import QualityClassifier, TrainingOptions
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    require_sample_study,
)


def create_labels_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "doc_id LONG, quality INT").coalesce(1)
    )


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, features = np.nonzero(dense)
    return SparseRows(
        features,
        dense[rows, features],
        np.searchsorted(rows, np.arange(len(dense) + 1)),
    )


def test_factorization_machine_score_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20, 6)) * (rng.random((20, 6)) < 0.5)
    parameters = rng.normal(size=(4, 6)) / 2
    labels = rng.integers(0, 2, 20)
    model = FactorizationMachine(parameters)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return dense @ weights[0] + np.einsum(
            "ri,ij,rj->r", dense, np.triu(weights[1:].T @ weights[1:], 1), dense
        )

    def compute_loss(weights: np.ndarray) -> float:
        return np.mean(
            np.logaddexp(0, compute_logits(weights)) - labels * compute_logits(weights)
        )

    np.testing.assert_allclose(
        model.probabilities(to_sparse_rows(dense)),
        1 / (1 + np.exp(-compute_logits(parameters))),
    )
    steps = 1e-6 * np.eye(24).reshape(-1, 4, 6)
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        model.gradient(to_sparse_rows(dense), labels).ravel(),
        numerical_gradient,
        atol=1e-6,
    )


def test_learns_word_metadata_interaction_across_shards(spark):
    # The label is positive when the vocabulary matches the source, an interaction that a linear model cannot learn.
    rows = [
        (
            n,
            generate_text(n, 40, ["ka", "lo"] if n % 2 else ["mi", "nu"]),
            "ab"[n // 2 % 2],
        )
        for n in range(600)
    ]
    docs_df = documents(spark, rows)
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(600)}
    options = TrainingOptions(max_documents=400, shard_documents=150, word_buckets=1024)
    classifier = QualityClassifier.fit(
        docs_df,
        create_labels_df(spark, list(true_labels.items())[:500]),
        [col("source")],
        options,
    )
    scores_df = classifier.score(docs_df.where("doc_id >= 500"))
    assert (
        np.mean(
            [
                (score > 0.5) == true_labels[doc_id]
                for doc_id, score in collect_sorted_rows(scores_df)
            ]
        )
        > 0.95
    )
    assert "Exchange" not in get_physical_plan(scores_df)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [*make_edge_case_rows(), (50, "word " * 500_000)]
    labels_df = create_labels_df(
        spark,
        [(0, 0), (1, None), (None, 1), (3, 1), (3, 0), (10, 0), (-1, 1), (999, 1)],
    )
    docs_df = documents(spark, rows)
    scores = collect_sorted_rows(
        QualityClassifier.fit(
            docs_df, labels_df, [col("n_chars")], TrainingOptions(mixings=1)
        ).score(docs_df)
    )
    assert [(doc_id,) for doc_id, _ in scores] == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[0] == scores_by_id[1]
        and scores_by_id[4] == scores_by_id[5]
        and scores_by_id[10] < 0.3 < scores_by_id[-1]
    )


def test_scores_default_to_half_without_labels_and_empty_input_returns_no_rows(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert {
        score
        for _, score in collect_sorted_rows(
            classifier.score(documents(spark, make_edge_case_rows()))
        )
    } == {0.5}
    assert classifier.score(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark):
    data_dir = require_sample_study("sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(data_dir, "labels")
    }
    scored = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored)
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted
                for doc_id, held_out, _, predicted in scored
                if held_out and doc_id in true_labels
            ]
        )
        > 0.9
    )

    docs_df, labels_df = (
        corpus.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs_df = docs_df.withColumns({"lang": lit("other"), "source": lit("other")})
    flipped_labels_df = labels_df.withColumn(
        "quality",
        when(corpus.in_fold(0), 1 - labels_df.quality).otherwise(labels_df.quality),
    )
    refit_scores = dict(
        collect_sorted_rows(
            corpus.fit_quality_classifier(docs_df, flipped_labels_df).score(docs_df)
        )
    )
    assert refit_scores == pytest.approx(
        {doc_id: score for doc_id, _, score, _ in scored}
    )
