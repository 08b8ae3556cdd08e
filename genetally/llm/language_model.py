"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

Texts are ASCII-lowercased and split on ASCII whitespace, and an end token is appended to each. Token counts
are exact. The hidden states emit frequent tokens directly; all other tokens map to a single "rare" symbol,
whose probability is divided among the rare and unknown tokens in proportion to their smoothed counts. Every
token therefore has a probability, and the probabilities sum to 1.

Only a bounded head of the vocabulary is serialized with each task. The tail grows with the corpus, so it
stays in a DataFrame and is looked up with a join. The hot keys that would skew that join are all in the head.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from genetally.cluster import materialize
from genetally.functions.general import alias_columns
from genetally.llm import ragged
from genetally.llm.hidden_markov import HiddenMarkovModel
from genetally.llm.texts import (
    Tokens,
    text_or_empty,
    select_id_and_text,
    apply_text_udf,
    schema_with_id,
    slice_batches,
)

# Words are never empty, so the end-of-text token cannot collide with a real word.
END_TOKEN = ""

_SYMBOL_DTYPE = np.dtype("<u2")
_TOKENS_PER_BATCH = 2**19
_MAX_PARTIAL_COUNTS = 2**20


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration. Each of the `iterations` is a full pass over the corpus.

    - `emitted_words` limits how many of the most frequent words the hidden `states` emit directly.
    - `head_words` limits how many words and counts are sent to each task. It does not affect the results.
    - `passage_tokens` is the chunk size used to bound memory during training. Scoring never splits texts.
    - `smoothing` is the pseudocount added to every token, including a single unknown token.
    """

    states: int = 8
    iterations: int = 5
    emitted_words: int = 2**14
    head_words: int = 2**18
    passage_tokens: int = 256
    smoothing: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0
            <= self.emitted_words
            <= min(self.head_words, np.iinfo(_SYMBOL_DTYPE).max)
            or self.smoothing <= 0
        ):
            raise ValueError(
                "emitted_words must fit into head_words and 16 bits, and smoothing must be positive"
            )


@dataclass(frozen=True)
class VocabularyHead:
    """The most frequent `words` and their `counts`, by descending count. `n_emitted` is the "rare" symbol's id."""

    words: pa.Array
    counts: np.ndarray
    n_emitted: int

    def tokenize(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens and each distinct token's index in the head, or `len(words)` if it is absent."""
        tokens = _tokenize(texts)
        token_indices = (
            pc.index_in(self.words, tokens.distinct.cast(self.words.type))
            .fill_null(-1)
            .to_numpy()
        )
        head_indices = np.full(len(tokens.distinct), len(self.words))
        head_indices[token_indices[token_indices >= 0]] = np.flatnonzero(
            token_indices >= 0
        )
        return tokens, head_indices

    def symbols(self, tokens: Tokens, head_indices: np.ndarray) -> pa.Array:
        return ragged.to_binary_array(
            np.minimum(head_indices, self.n_emitted).astype(_SYMBOL_DTYPE)[
                tokens.codes
            ],
            tokens.bounds,
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model. `vocabulary` has `n_types` rows of `word` and `count`, with counts summing to `n_tokens`."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    head: VocabularyHead
    chain: HiddenMarkovModel
    smoothing: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        options: TrainingOptions = TrainingOptions(),
        *,
        text_column: str = "text",
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. A null text is treated as empty and yields only the end token.

        If the input has no rows, every token is unknown and has probability 1.
        """
        texts_df = docs.select(text_or_empty(text_column).alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            _compute_partial_counts, "word STRING, count BIGINT"
        )
        vocabulary_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        n_tokens, n_types, head = _summarize_vocabulary(vocabulary_df, options)

        emitted_counts = head.counts[: head.n_emitted]
        priors = options.smoothing * np.append(
            np.ones(len(emitted_counts)), n_types - len(emitted_counts) + 1
        )
        weights = priors + np.append(emitted_counts, n_tokens - emitted_counts.sum())
        hmm = HiddenMarkovModel.initial(weights, options.states, options.seed)
        symbols = apply_text_udf(
            lambda texts: head.symbols(*head.tokenize(texts)), "BINARY", "text"
        )
        sequences_df = materialize(texts_df.select(symbols.alias("symbols")), "symbols")
        for _ in range(options.iterations if n_tokens else 0):
            expected_counts = _compute_expected_counts(
                sequences_df, hmm, options.passage_tokens
            )
            hmm = HiddenMarkovModel.from_counts(
                expected_counts, priors, options.smoothing
            )
        return cls(vocabulary_df, n_tokens, n_types, head, hmm, options.smoothing)

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each text, returning one row per input row. Null and duplicate ids are preserved.

        - `n_tokens`, `n_known`: the number of tokens in the text, and how many of them were seen in training.
        - `score`: the log10 probability of the full text. The scaled forward algorithm supports any length.
        - `base_score`: the log10 probability under a smoothed unigram model, as a baseline for the HMM.

        A null or empty text is scored as a single end token. Other columns are ignored. Empty input returns no rows.
        """
        texts_df = select_id_and_text(docs, id_column, text_column)
        fields = "n_tokens BIGINT, n_rare BIGINT, head_logs DOUBLE, rare_logs DOUBLE, tail ARRAY<STRING>, chain DOUBLE"
        head_scores_df = texts_df.mapInArrow(
            _make_head_scorer(self.head, self.chain, self.smoothing),
            schema_with_id(texts_df, fields),
        )
        indexed_df = head_scores_df.withColumns(
            {"row": monotonically_increasing_id(), "n_tail": size("tail")}
        )
        head_scores_df = materialize(indexed_df, "head-scores")

        # An out-of-vocabulary word can still be frequent here; adaptive query execution handles the skewed join key.
        known_tail_df = head_scores_df.select(
            "row", explode("tail").alias("word")
        ).join(self.vocabulary, "word")
        gain = log10(1 + col("count") / self.smoothing)
        tail_scores_df = known_tail_df.groupBy("row").agg(
            *alias_columns(tail_known=count("*"), tail_gain=F.sum(gain))
        )

        tail_logs = col("n_tail") * math.log10(self.smoothing) + zeroifnull("tail_gain")
        total_mass = self.n_tokens + self.smoothing * (self.n_types + 1)
        rare_mass = (
            total_mass
            - (self.head.counts[: self.head.n_emitted] + self.smoothing).sum()
        )
        score_columns = alias_columns(
            n_known=col("n_tokens") - col("n_tail") + zeroifnull("tail_known"),
            base_score=col("head_logs")
            + tail_logs
            - col("n_tokens") * math.log10(total_mass),
            score=col("chain")
            + col("rare_logs")
            + tail_logs
            - col("n_rare") * math.log10(rare_mass),
        )
        return head_scores_df.join(tail_scores_df, "row", "left").select(
            col("id").alias(id_column), "n_tokens", *score_columns
        )


def _tokenize(texts: pa.Array) -> Tokens:
    words = Tokens.words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Tokens(distinct, codes, ragged.lengths_to_bounds(words.counts + 1))


def _compute_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within a partition, flushing whenever the buffer reaches its size limit."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = (
            pa.Table.from_batches(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return table.rename_columns({"count_sum": "count"}).to_batches(2**16)

    buffer = []
    for batch in slice_batches(batches):
        tokens = _tokenize(batch["text"])
        buffer.append(
            pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
            )
        )
        if sum(map(len, buffer)) >= _MAX_PARTIAL_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _summarize_vocabulary(
    vocabulary_df: DataFrame, options: TrainingOptions
) -> tuple[int, int, VocabularyHead]:
    """Return the total and distinct token counts and the head. Cutoffs never split words with equal counts.

    A corpus of `n` tokens has at most `sqrt(2 n)` distinct counts, so the histogram is safe to collect.
    """
    histogram_df = vocabulary_df.groupBy("count").agg(count("*").alias("types"))
    histogram = histogram_df.toArrow().sort_by([("count", "descending")])
    counts = histogram["count"].to_numpy()
    types = histogram["types"].to_numpy()
    n_emitted = int(types[np.cumsum(types) <= options.emitted_words].sum())
    max_tail_count = int(counts[np.cumsum(types) > options.head_words].max(initial=0))
    head_table = vocabulary_df.where(col("count") > max_tail_count).toArrow()
    head_table = head_table.sort_by([("count", "descending"), ("word", "ascending")])
    head = VocabularyHead(
        head_table["word"].combine_chunks(), head_table["count"].to_numpy(), n_emitted
    )
    return int(counts @ types), int(types.sum()), head


def _compute_expected_counts(
    sequences_df: DataFrame, hmm: HiddenMarkovModel, passage_tokens: int
) -> np.ndarray:
    """Run one E-step: accumulate expected counts per partition, then shuffle and sum them by matrix column."""
    state_columns = [f"state_{state}" for state in range(len(hmm.start))]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            symbols, bounds = ragged.from_arrow(batch["symbols"], _SYMBOL_DTYPE)
            n_passages = -(-np.diff(bounds) // passage_tokens)
            offsets = (
                ragged.concat_ranges(np.zeros_like(n_passages), n_passages)
                * passage_tokens
            )
            passage_bounds = np.append(
                np.repeat(bounds[:-1], n_passages) + offsets, bounds[-1]
            )
            for start, end in ragged.iter_chunk_ranges(
                passage_bounds, _TOKENS_PER_BATCH
            ):
                total = total + hmm.expected_counts(
                    symbols, passage_bounds[start : end + 1]
                )
        if np.ndim(total):
            nonzero_columns = np.flatnonzero(total.any(axis=0))
            yield pa.record_batch(
                {"column": nonzero_columns}
                | dict(zip(state_columns, total[:, nonzero_columns]))
            )

    schema = ", ".join(["column BIGINT", *(f"{name} DOUBLE" for name in state_columns)])
    column_indices, *sums = (
        sequences_df.mapInArrow(count_partition, schema)
        .groupBy("column")
        .sum(*state_columns)
        .toArrow()
        .columns
    )
    counts = np.zeros(
        (len(state_columns), 1 + len(state_columns) + hmm.emissions.shape[1])
    )
    counts[:, column_indices.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _make_head_scorer(head: VocabularyHead, hmm: HiddenMarkovModel, smoothing: float):
    """Build a `mapInArrow` function that computes partial scores from the head and extracts each text's tail words."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(head.counts + smoothing), 0)
        for batch in batches:
            head_scores = pa.concat_batches(
                [
                    compute_head_scores(chunk, log_counts)
                    for chunk in slice_batches([batch])
                ]
            )
            log_likelihoods = hmm.log10_likelihoods(
                *ragged.from_arrow(head_scores["symbols"], _SYMBOL_DTYPE)
            )
            yield head_scores.drop_columns("symbols").append_column(
                "chain", pa.array(log_likelihoods)
            )

    def compute_head_scores(
        batch: pa.RecordBatch, log_counts: np.ndarray
    ) -> pa.RecordBatch:
        tokens, head_indices = head.tokenize(batch["text"])
        is_rare = head_indices >= head.n_emitted
        tail_positions = np.flatnonzero((head_indices == len(head.words))[tokens.codes])
        tail_words = tokens.distinct.take(tokens.codes[tail_positions])
        columns = {
            "id": batch["id"],
            "n_tokens": tokens.counts,
            "n_rare": tokens.total(is_rare),
            "head_logs": tokens.total(log_counts[head_indices]),
            "rare_logs": tokens.total(log_counts[head_indices] * is_rare),
            "tail": pa.ListArray.from_arrays(
                np.searchsorted(tail_positions, tokens.bounds), tail_words
            ),
            "symbols": head.symbols(tokens, head_indices),
        }
        return pa.record_batch(columns)

    return score_partition
