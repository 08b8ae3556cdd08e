"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genetally.llm import ragged
from genetally.llm.factorization_machine import SparseRows
from genetally.llm.texts import Tokens, count_bytes, stable_hashes

_N_STATISTICS = 15
_SENTENCE_MARKS = b".,;:?"
_OTHER_MARKS = bytes(set(string.punctuation.encode()) - set(_SENTENCE_MARKS))


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: word hash buckets, then text statistics, then hash buckets for each metadata field."""

    word_buckets: int
    n_fields: int
    field_buckets: int = 256

    @property
    def size(self) -> int:
        return self.word_buckets + _N_STATISTICS + self.n_fields * self.field_buckets

    def rows(self, texts: pa.Array, field_hashes: Sequence[pa.Array]) -> SparseRows:
        """Build sparse feature rows. Word buckets hold sqrt(relative term frequency) to normalise for text length."""
        words, counts = Tokens.words(texts).tallied()
        n_words = np.maximum(ragged.segment_sum(counts, words.bounds), 1)
        buckets = (stable_hashes(words.distinct) % self.word_buckets).astype(np.int64)
        field_offset = self.word_buckets + _N_STATISTICS
        fields = [
            field_offset
            + i * self.field_buckets
            + hashes.to_numpy() % self.field_buckets
            for i, hashes in enumerate(field_hashes)
        ]
        dense_indices = np.column_stack(
            [
                np.tile(np.arange(self.word_buckets, field_offset), (len(texts), 1)),
                *fields,
            ]
        )
        row_offsets = np.arange(len(texts) + 1) * self.size
        word_cells = np.repeat(
            row_offsets[ragged.segment_ids(words.bounds)] + buckets[words.codes], counts
        )
        cells, cell_counts = np.unique(
            np.append(word_cells, row_offsets[:-1, None] + dense_indices),
            return_counts=True,
        )

        bounds = np.searchsorted(cells, row_offsets)
        row_ids = ragged.segment_ids(bounds)
        features = cells - row_offsets[row_ids]
        values = np.sqrt(cell_counts / n_words[row_ids])
        statistics = _compute_text_statistics(texts, words, counts, n_words)
        values[features >= self.word_buckets] = np.column_stack(
            [*statistics, *map(np.ones_like, fields)]
        ).ravel()
        return SparseRows(features, values.astype(np.float32), bounds)


def _compute_text_statistics(
    texts: pa.Array, words: Tokens, counts: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Return a bias term plus ratio and log features that have roughly unit scale without corpus-level scaling."""
    lines = Tokens.lines(texts)
    n_lines = np.maximum(lines.counts, 1)
    lengths = pc.utf8_length(words.distinct).to_numpy()

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return ragged.segment_sum(values[words.codes] * counts, words.bounds) / n_words

    return [
        np.ones(len(texts)),
        np.log10(n_words) - 2,
        np.log10(n_words / n_lines) - 1,
        np.log2(1 + mean_per_word(lengths)) - 2.5,
        4 * words.counts / n_words - 2,
        np.sqrt(4 * ragged.segment_max(counts, words.bounds) / n_words),
        2 * ragged.segment_sum(counts == 1, words.bounds) / np.maximum(words.counts, 1)
        - 1,
        2 * (lines.counts - lines.tallied()[0].counts) / n_lines,
        2 * mean_per_word(lengths == 1),
        2 * mean_per_word(lengths <= 3),
        2 * mean_per_word(lengths > 20),
        2
        * mean_per_word(
            pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
        ),
        2 * mean_per_word(count_bytes(words.distinct, string.digits.encode()) > 0),
        2 * mean_per_word(count_bytes(words.distinct, _SENTENCE_MARKS) > 0),
        2 * mean_per_word(count_bytes(words.distinct, _OTHER_MARKS) > 0),
    ]
