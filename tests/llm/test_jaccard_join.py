"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from genetally.llm import queries
from genetally.llm.jaccard_join import (
    BlockSize,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from genetally.llm.minhash import LshForest
from tests.llm.classes import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    read_sample_table,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    sort_rows,
    collect_sorted_rows,
    create_session_with_settings,
    require_sample_study,
)


def brute_force_clusters(rows: list[tuple[int, str | None]]) -> list[tuple]:
    tokenized = [WORD_PATTERN.findall((text or "").lower()) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    intersection_sizes = np.array(
        [[len(a & b) for b in shingle_sets] for a in shingle_sets]
    )
    sizes = np.array(list(map(len, shingle_sets)))
    similarity = intersection_sizes / np.maximum(
        sizes + sizes[:, None] - intersection_sizes, 1
    )
    return find_connected_components([doc_id for doc_id, _ in rows], similarity >= 0.8)


def make_near_duplicates(seed: int, count: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    edit_positions = (
        rng.sample(range(n_words), rng.randint(0, 2)) for _ in range(count)
    )
    return [
        " ".join(
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        )
        for positions in edit_positions
    ]


def make_number_text(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def test_minhash_agreement_approximates_jaccard_similarity():
    forest = LshForest()
    paired_texts = [
        text
        for start in range(0, 200_000, 200)
        for text in (
            make_number_text(start, start + 104),
            make_number_text(start, start + 84),
        )
    ]
    signatures = forest.signatures(*forest.shingle_sets(pa.array(paired_texts)))
    matches = signatures[0::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches[:, :, : forest.first_depth].all(axis=2).mean() == pytest.approx(
        0.8**forest.first_depth, abs=0.01
    )
    assert matches.sum(axis=(1, 2)).min() > forest.min_agreement


def test_handles_skewed_nodes_chains_ties_and_edge_cases_without_broadcast(spark):
    shared_passage = [
        f"{generate_text(1, 60)} {generate_text(seed, seed)}" for seed in range(5, 30)
    ]
    chain = [make_number_text(start, start + 104) for start in range(0, 50, 10)]
    at_and_below_threshold = [
        make_number_text(1000, 1104),
        make_number_text(1000, 1084),
        make_number_text(2000, 2104),
        make_number_text(2000, 2083),
    ]
    long_pair = [
        make_number_text(10**6, 10**6 + 300_000),
        make_number_text(10**6 + 20_000, 10**6 + 310_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *make_near_duplicates(2, 60, 100),
        *shared_passage,
        *chain,
        *at_and_below_threshold,
        *long_pair,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    small_batch_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        "spark.sql.shuffle.partitions": "3",
    }
    no_broadcast_session = create_session_with_settings(
        spark, NO_BROADCAST_SETTINGS | small_batch_settings
    )
    docs_df = documents(
        no_broadcast_session, [*rows, rows[20], (None, texts[20]), (None, None)]
    )
    clusters_df = cluster_by_jaccard(docs_df, block_size=BlockSize(documents=20))
    assert collect_sorted_rows(clusters_df) == sort_rows(
        [*brute_force_clusters(rows), (None, 0, None, True)]
    )


def test_high_degree_documents_use_shorter_prefixes_to_improve_recall(spark):
    forest = LshForest(trees=6, target_recall=0.9)
    rows = [
        (doc_id, f"{make_number_text(0, 84)} {generate_text(doc_id, 10)}")
        for doc_id in range(100)
    ]
    assert forest.miss_rate(forest.first_depth) * 99 > 5
    actual = collect_sorted_rows(cluster_by_jaccard(documents(spark, rows), forest))
    assert len(set(actual) & set(brute_force_clusters(rows))) >= 90


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    docs_df = documents(
        spark,
        [
            (5, text_a),
            *[(2, f"{text_a} more")] * 2,
            (7, text_b),
            (8, None),
            (9, None),
            (None, text_a),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.where("doc_id IS DISTINCT FROM 5").distinct()
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=2)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark):
    data_dir = require_sample_study("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    assert collect_sorted_rows(queries.jaccard_links(spark, data_dir)) == sort_rows(
        brute_force_clusters(rows)
    )
