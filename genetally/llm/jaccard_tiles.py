"""Executor-side processing of LSH forest tiles: screen pairs by signature, or verify them against the text.

Both steps generate a tile's pairs the same way, so pairs need not be stored between them. To avoid double counting,
each pair is owned by the deepest searched node that contains both documents, with ties going to the first tree.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from genetally.llm import ragged
from genetally.llm.links import LinkAccumulator, iter_tile_blocks
from genetally.llm.minhash import SIGNATURE_DTYPE, LshForest

_PAIRS_PER_BATCH = 2**16


def screen(
    batch: pa.RecordBatch, bounds: np.ndarray, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that have a candidate match, replacing the `signature` column with `missed`.

    A match found with probability `p` implies an expected `(1 - p) / p` similar matches that were missed.
    """
    signatures = ragged.from_arrow(batch["signature"], SIGNATURE_DTYPE)[0].reshape(
        len(batch), forest.trees, -1
    )
    miss_rates = forest.miss_rate(
        forest.first_depth, np.linspace(0, 1, signatures[0].size + 1)
    )
    misses_per_match = miss_rates / (1 - miss_rates)
    expected_misses = np.zeros(len(batch))
    has_match = np.zeros(len(batch), bool)
    for *sides, agreement in _iter_candidate_pairs(
        batch, bounds, signatures, batch["size"].to_numpy(), forest
    ):
        for side in sides:
            has_match[side] = True
            np.add.at(expected_misses, side, misses_per_match[agreement])
    yield batch.drop_columns("signature").append_column(
        "missed", pa.array(expected_misses)
    ).filter(has_match)


def verify(
    batch: pa.RecordBatch, bounds: np.ndarray, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Verify pairs by exact Jaccard similarity and yield link tallies for each chunk of tiles."""
    for start, end in ragged.iter_chunk_ranges(
        ragged.from_arrow(batch["text"])[1][bounds], ragged.SLICE_BYTES
    ):
        yield _compute_exact_links(
            batch[bounds[start] : bounds[end]],
            bounds[start : end + 1] - bounds[start],
            forest,
        )


def _compute_exact_links(
    batch: pa.RecordBatch, bounds: np.ndarray, forest: LshForest
) -> pa.RecordBatch:
    shingles, set_bounds = forest.shingle_sets(batch["text"])
    sizes = np.diff(set_bounds)
    signatures = forest.signatures(shingles, set_bounds)
    encoded_shingles = pa.array(shingles).dictionary_encode()
    shingle_sets = np.split(
        encoded_shingles.indices.to_numpy().astype(np.intp), set_bounds[1:-1]
    )
    accumulator = LinkAccumulator(batch)
    in_left_set = np.zeros(len(encoded_shingles.dictionary), np.int32)
    for left, right, _ in _iter_candidate_pairs(
        batch, bounds, signatures, sizes, forest
    ):
        intersection_sizes = np.empty(len(left), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(ragged.run_start_mask(left)).tolist(), len(left)]
        ):
            left_set, right_rows = shingle_sets[left[start]], right[start:end]
            in_left_set[left_set] = 1
            hits = in_left_set[
                np.concatenate([shingle_sets[row] for row in right_rows.tolist()])
            ]
            intersection_sizes[start:end] = np.add.reduceat(
                hits, ragged.lengths_to_bounds(sizes[right_rows])[:-1]
            )
            in_left_set[left_set] = 0
        is_match = (
            intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
            >= forest.threshold
        )
        accumulator.add(left[is_match], right[is_match])
    return accumulator.result()


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    signatures: np.ndarray,
    sizes: np.ndarray,
    forest: LshForest,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row pairs owned by their tile that pass the size and signature filters, with their agreement counts."""
    trees, depths, min_depths = (
        batch[name].to_numpy() for name in ("tree", "depth", "reach")
    )
    prior_owners = _find_prior_owner_nodes(signatures, trees, depths, forest)
    flat_signatures = signatures.reshape(len(batch), -1)
    min_agreement = forest.min_agreement
    for left, right in _iter_tile_pairs(batch, bounds, searching=min_depths <= depths):
        for node_keys in prior_owners:
            in_different_nodes = node_keys[left] != node_keys[right]
            left = left[in_different_nodes]
            right = right[in_different_nodes]
        passes_size_filter = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= forest.threshold
        )
        left = left[passes_size_filter]
        right = right[passes_size_filter]
        agreement = (flat_signatures[left] == flat_signatures[right]).sum(
            axis=1, dtype=np.uint16
        )
        is_candidate = agreement >= min_agreement
        yield left[is_candidate], right[is_candidate], agreement[is_candidate]


def _find_prior_owner_nodes(
    signatures: np.ndarray, trees: np.ndarray, depths: np.ndarray, forest: LshForest
) -> np.ndarray:
    """Return, per tree and row, the key of the node that takes precedence over the row's tile for pairs it contains.

    This is the node at the same depth for earlier trees, and otherwise the node one level deeper if it was searched.
    If neither applies, the row gets a unique sentinel value.
    """
    keys = forest.prefix_keys(signatures)
    rows = np.arange(len(signatures))
    child_keys = keys[np.minimum(depths + 1, forest.label_length), rows]
    child_or_sentinel = np.where(
        depths[:, None] < forest.first_depth,
        child_keys,
        rows[:, None].astype(keys.dtype),
    )
    return np.where(
        np.arange(forest.trees) < trees[:, None], keys[depths, rows], child_or_sentinel
    ).T.copy()


def _iter_tile_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, searching: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each tile's row pairs where at least one row is flagged in `searching`, grouped by left row.

    The right blocks are concatenated, each with its `searching` rows last, so every left row pairs with the
    `count` rows just before the `end` of its tile's right block.
    """
    pair_ranges, right_rows, end = [], [], 0
    for left, right, same_block in iter_tile_blocks(batch, bounds):
        right = right[np.argsort(searching[right], kind="stable")]
        left = right if same_block else left
        max_pairs = np.arange(len(right))[::-1] if same_block else len(right)
        count = np.where(searching[left], max_pairs, np.count_nonzero(searching[right]))
        end += len(right)
        pair_ranges.append(np.stack([left, end - count, count]))
        right_rows.append(right)
    if pair_ranges:
        (left_rows, starts, counts), right_rows = np.hstack(
            pair_ranges
        ), np.concatenate(right_rows)
        for chunk_range in ragged.iter_chunk_ranges(
            ragged.lengths_to_bounds(counts), _PAIRS_PER_BATCH
        ):
            chunk = slice(*chunk_range)
            yield np.repeat(left_rows[chunk], counts[chunk]), right_rows[
                ragged.concat_ranges(starts[chunk], counts[chunk])
            ]
