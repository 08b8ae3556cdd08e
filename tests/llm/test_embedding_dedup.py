"""Tests for embedding deduplication, using brute-force pairwise cosine similarity as the reference."""

import math

import numpy as np
import pytest

from genetally.llm import queries
from genetally.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.classes import find_connected_components
from tests.llm.corpora import read_sample_table, with_colliding_columns
from tests.support import (
    NO_BROADCAST_SETTINGS,
    sort_rows,
    collect_sorted_rows,
    create_session_with_settings,
    require_sample_study,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")
    return with_colliding_columns(df.coalesce(2))


def brute_force_clusters(rows: list[tuple], threshold: float) -> list[tuple]:
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector, _ in rows]
    group_keys = [(label, len(vector)) for _, vector, label in rows]
    adjacency = [
        [a == b and u @ v >= threshold for b, v in zip(group_keys, unit_vectors)]
        for a, u in zip(group_keys, unit_vectors)
    ]
    return sort_rows(
        find_connected_components([vec_id for vec_id, *_ in rows], np.array(adjacency))
    )


@pytest.mark.parametrize(
    "threshold, settings",
    [(0.93, {}), (0.5, NO_BROADCAST_SETTINGS)],
    ids=["small", "huge"],
)
def test_matches_brute_force_with_many_blocks_duplicates_and_mixed_dimensions(
    spark, threshold, settings
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 50)) * np.linspace(2, 0.3, 50)
    points = centroids[rng.geometric(0.3, 300) % 12] + rng.normal(0, 0.33, (300, 50))
    vectors = [
        *points.tolist(),
        *[points[0].tolist()] * 40,
        *rng.normal(size=(30, 3)).tolist(),
    ]
    rows = [
        (int(vec_id), vector, int(vec_id % 5 == 0))
        for vec_id, vector in zip(rng.permutation(370), vectors)
    ]
    session = create_session_with_settings(
        spark, settings | {"spark.sql.shuffle.partitions": "3"}
    )
    clusters_df = find_near_duplicate_vectors(
        create_embeddings_df(session, rows), threshold, block_rows=20
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(rows, threshold)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    invalid_rows = [
        (100 + i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    valid_rows = [
        (1, [3.0, 4.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [-1e300, 0.0], 1),
        (4, [-1e-300, 0.0], 1),
        (5, [1.0, 0.0], 2),
    ]
    null_or_duplicate_key_rows = [
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        valid_rows[0],
        (2, None, 1),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (5, 6, 7, None, *range(100, 112))
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *singletons,
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            create_embeddings_df(
                spark, [*valid_rows, *null_or_duplicate_key_rows, *invalid_rows]
            ),
            0.6,
        )
    ) == sort_rows(expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rows = [
        (1, [3.0, 4.0], 1),
        (2, [1.0, 0.0], 1),
        *((10 + n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS)),
    ]
    float32_df = spark.createDataFrame(
        rows, "vec_id LONG, embedding ARRAY<FLOAT>, label INT"
    ).coalesce(1)
    # In single precision, 3 / 5 is 0.60000002.
    assert (
        find_near_duplicate_vectors(float32_df, 0.60000001)
        .where("n_links > 0")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_embeddings_df(spark, []), group_column=None
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_corpus(spark):
    data_dir = require_sample_study("sf0.001")
    rows = [tuple(row.values()) for row in read_sample_table(data_dir, "embeddings")]
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, data_dir)
    ) == brute_force_clusters(rows, 0.93)
