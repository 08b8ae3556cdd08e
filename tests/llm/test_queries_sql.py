"""Compare the similarity queries with their reference SQL on inputs that contain duplicates."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from genetally.llm import queries
from genetally.llm.queries_sql import SHINGLE_CLASSES_SQL, VECTOR_COMPONENTS_SQL
from tests.support import assert_matches_sql, require_sample_study


def test_jaccard_links_match_sql_on_sample_corpus(spark):
    data_dir = require_sample_study("sf0.01")
    result_df = queries.jaccard_links(spark, data_dir)
    assert (
        assert_matches_sql(result_df, SHINGLE_CLASSES_SQL, data_dir)
        > result_df.where("kept").count()
    )


def test_embedding_duplicates_match_sql_on_near_duplicate_and_invalid_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    noisy_vectors = (
        rng.normal(size=(20, 64)).repeat(20, axis=0) + rng.normal(0, 0.3, (400, 64))
    ).tolist()
    vectors = [
        *noisy_vectors,
        *noisy_vectors[:30],
        *[None, [], [0.0] * 64, [1.0, None], [1.0, math.nan]] * 6,
    ]
    ids = range(len(vectors))
    labels = [(0, 1, None)[vec_id % 3] for vec_id in ids]
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": labels,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert (
        assert_matches_sql(result_df, VECTOR_COMPONENTS_SQL, str(tmp_path))
        > result_df.where("kept").count() + 100
    )
