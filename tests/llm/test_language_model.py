import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from genetally.llm import queries
from genetally.llm.hidden_markov import HiddenMarkovModel
from genetally.llm.language_model import LanguageModel, TrainingOptions
from genetally.llm.ragged import lengths_to_bounds
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
)
from tests.support import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    require_sample_study,
)

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = lengths_to_bounds(np.array([len(sequence) for sequence in SEQUENCES]))
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(word.encode().lower() for word in WORD_PATTERN.findall(text or "")), b""]


def compute_expected_base_scores(
    rows: list[tuple], train_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in reference_tokenize(text)])
        for doc_id, text in rows
    ]
    return sort_rows(
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in counts_by_doc
    )


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((3, 8)), np.zeros(4), 0
    )
    likelihoods, expected = [], np.zeros((3, 8))
    for sequence in SEQUENCES:
        paths = list(product(range(3), repeat=len(sequence)))
        path_probs = [
            model.start[path[0]]
            * model.transitions[path[:-1], path[1:]].prod()
            * model.emissions[path, sequence].prod()
            for path in paths
        ]
        likelihoods.append(sum(path_probs))
        for path, prob in zip(paths, path_probs):
            columns = [
                0,
                *(1 + state for state in path[1:]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                ([path[0], *path[:-1], *path], columns),
                prob / likelihoods[-1],
            )
    np.testing.assert_allclose(
        model.log10_likelihoods(SYMBOLS, BOUNDS), np.log10(likelihoods)
    )
    np.testing.assert_allclose(model.expected_counts(SYMBOLS, BOUNDS), expected)


def test_each_em_iteration_increases_likelihood():
    models = [HiddenMarkovModel.initial(np.ones(4), 2, seed=0)]
    for _ in range(8):
        models.append(
            HiddenMarkovModel.from_counts(
                models[-1].expected_counts(SYMBOLS, BOUNDS), np.zeros(4), 0
            )
        )
    assert all(
        a < b
        for a, b in pairwise(
            model.log10_likelihoods(SYMBOLS, BOUNDS).sum() for model in models
        )
    )


def test_edge_case_scores_match_reference_counts_and_forward_algorithm(spark):
    train_rows = [
        *make_edge_case_rows(),
        *((100 + seed, generate_text(seed, 300)) for seed in range(10)),
    ]
    rows = [
        *make_edge_case_rows(),
        (50, generate_text(77, 20_000)),
        (51, "never seen before"),
    ]
    options = TrainingOptions(states=3, iterations=2, emitted_words=25, head_words=200)
    model = LanguageModel.fit(documents(spark, train_rows), options)
    scored = model.score(documents(spark, rows)).toArrow()
    assert 0 < model.head.n_emitted < len(model.head.words) < model.n_types
    assert_same_rows(
        collect_sorted_rows(scored, *BASE_COLUMNS),
        compute_expected_base_scores(rows, train_rows),
    )

    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    emitted_words = model.head.words.to_pylist()[: model.head.n_emitted]
    symbols = {word.encode(): symbol for symbol, word in enumerate(emitted_words)}
    rare_mass = 0.5 + sum(
        count + 0.5 for token, count in counts.items() if token not in symbols
    )

    def compute_log_likelihood(text: str | None) -> float:
        total, state_probs = 0.0, model.chain.start
        for token in reference_tokenize(text):
            token_weight = 1 if token in symbols else (counts[token] + 0.5) / rare_mass
            joint = (
                state_probs
                * model.chain.emissions[:, symbols.get(token, -1)]
                * token_weight
            )
            total = total + math.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.chain.transitions
        return total

    assert_same_rows(
        collect_sorted_rows(scored, "doc_id", "score"),
        sort_rows((doc_id, compute_log_likelihood(text)) for doc_id, text in rows),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert_same_rows(
        collect_sorted_rows(model.score(documents(spark, [(1, "two words")]))),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert model.score(documents(spark, [])).collect() == []


def test_query_counts_are_exact_and_hmm_lowers_held_out_perplexity(spark):
    data_dir = require_sample_study("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5 != 1]
    scored = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        collect_sorted_rows(scored, *BASE_COLUMNS),
        compute_expected_base_scores(rows, train_rows),
    )
    assert scored["train_tokens"].unique().to_pylist() == [
        sum(len(reference_tokenize(text)) for _, text in train_rows)
    ]
    held_out_totals = scored.filter(scored["held_out"]).to_pandas().sum()
    assert held_out_totals.held_out == pytest.approx(len(rows) - len(train_rows))
    assert (
        10
        ** (
            (held_out_totals.base_score - held_out_totals.score)
            / held_out_totals.n_tokens
        )
        < 0.7
    )
