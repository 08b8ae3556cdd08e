"""Word shingling, MinHash signatures, and recall probabilities for an LSH forest (Bawa et al., 2005)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genetally.llm import ragged
from genetally.llm.texts import Tokens, stable_hashes

SIGNATURE_DTYPE = np.dtype("<u2")

# The odd integer nearest to 2**64 divided by the golden ratio, a common multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_IN_CACHE = 2**16
_SCREEN_FALSE_NEGATIVE_RATE = 1e-10


@dataclass(frozen=True)
class LshForest:
    """Similarity threshold and search parameters for an LSH forest.

    Documents are linked if the Jaccard similarity of their sets of lowercased shingles (`shingle_words` words each)
    is at least `threshold`. Each of the `trees` is a trie keyed by labels of `label_length` MinHash values. A
    document's prefixes are shortened until the probability of finding all its links is at least `target_recall`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 24
    label_length: int = 8
    target_recall: float = 0.9999
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.miss_rate(1) <= 1 - self.target_recall
        ):
            raise ValueError(
                "these trees cannot reach the target recall at this threshold"
            )

    def miss_rate(
        self, depth: int, similarity: float | np.ndarray = 0.0
    ) -> float | np.ndarray:
        """Return the probability that a pair at `max(similarity, threshold)` shares no prefix of length `depth`."""
        return (1 - np.maximum(similarity, self.threshold) ** depth) ** self.trees

    @property
    def first_depth(self) -> int:
        """The maximum prefix length that meets the target recall for a single link."""
        depths = range(self.label_length, 0, -1)
        return next(
            depth for depth in depths if self.miss_rate(depth) <= 1 - self.target_recall
        )

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching signature values, set for a false negative rate of at most 1e-10."""
        num_hashes = self.trees * self.label_length
        p = self.threshold
        binomial_pmf = (
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > _SCREEN_FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short nonblank texts are padded to one shingle."""
        words = Tokens.words(texts)
        hashes = stable_hashes(pc.utf8_lower(words.distinct))[words.codes]
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
        n_windows = max(len(hashes) - self.shingle_words + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for shift in range(self.shingle_words):
            _mix_hash(window_hashes, hashes[shift : shift + n_windows])

        counts = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        shingles = window_hashes[
            ragged.concat_ranges(
                ragged.lengths_to_bounds(words.counts + padding)[:-1], counts
            )
        ]
        bounds = ragged.lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = ragged.run_start_mask(shingles)
        is_first[bounds[:-1][counts > 0]] = True
        return shingles[is_first], ragged.lengths_to_bounds(
            ragged.segment_sum(is_first, bounds)
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return MinHash signatures indexed by (set, tree, position). Each value holds 16 bits of a minimum hash."""
        num_hashes = self.trees * self.label_length
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )
        nonempty_sets = np.flatnonzero(np.diff(bounds))
        offsets = np.append(bounds[nonempty_sets], bounds[-1])
        keys = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.empty((num_hashes, len(nonempty_sets)), np.uint32)
        for start, end in ragged.iter_chunk_ranges(offsets, _SHINGLES_IN_CACHE):
            chunk = keys[offsets[start] : offsets[end]]
            chunk_offsets = offsets[start:end] - offsets[start]
            permuted = np.empty_like(chunk)
            for multiplier, result in zip(multipliers, min_hashes[:, start:end]):
                np.minimum.reduceat(
                    np.multiply(chunk, multiplier, out=permuted),
                    chunk_offsets,
                    out=result,
                )
        signatures = np.zeros((len(bounds) - 1, num_hashes), SIGNATURE_DTYPE)
        signatures[nonempty_sets] = (min_hashes >> 1).T
        return signatures.reshape(-1, self.trees, self.label_length)

    def prefix_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix, indexed by (depth, set, tree)."""
        keys = np.zeros((self.label_length + 1, len(signatures), self.trees), np.uint64)
        for depth in range(self.label_length):
            keys[depth + 1] = keys[depth]
            _mix_hash(keys[depth + 1], signatures[:, :, depth])
        return keys


def _mix_hash(state: np.ndarray, values: np.ndarray) -> None:
    state ^= values
    state *= _HASH_MULTIPLIER
    state ^= state >> 29
