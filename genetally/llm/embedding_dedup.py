"""Find near-duplicate vectors with an exact, tiled cosine similarity search in PCA order.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates the norm
in the leading dimensions. Each tile computes dot products over those first. The remaining dimensions contribute at
most the product of the two suffix norms, so a pair is pruned as soon as it cannot reach the threshold.

Each group is partitioned into blocks along the first axis, and a vector is only replicated to the tiles of nearby
blocks. Exact duplicates are compared once. No links are missed; the choice of axes only affects performance.

Vectors are shuffled twice: to deduplicate and to partition by tile. Floats are only upcast to doubles within tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from genetally.cluster import materialize
from genetally.functions.general import alias_columns
from genetally.llm import ragged
from genetally.llm.links import (
    TALLY_SCHEMA,
    LinkAccumulator,
    assign_duplicate_classes,
    map_tiles,
    deduplicate_by_id,
    iter_tile_blocks,
)
from genetally.operators.joins import Lookup

_GROUP_KEY = ("group", "dimensions")
_BINS_PER_UNIT = 64
_DIMENSIONS_AT_ONCE, _ROWS_AT_ONCE = 16, 64
# Tolerance added to the pruning bounds, well above the rounding error of the rotation.
_EPSILON = 1e-9


@dataclass(frozen=True)
class _PrincipalAxes:
    """Principal axes, as columns, for the most common vector dimension. Vectors of other dimensions are not rotated."""

    columns: np.ndarray

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        normalized = _l2_normalize(vectors)
        return (
            normalized @ self.columns
            if normalized.shape[1] == len(self.columns)
            else normalized
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return one row per integer id with `n_links`, `component_id` and `kept`.

    Two vectors are linked if they have the same group and dimension, and either are identical or have a
    double-precision cosine similarity of at least `threshold`. `component_id` is the smallest id in the connected
    component, and that vector is marked `kept`. Without a `group_column`, all vectors form one group. Each task
    compares about `block_rows` by `block_rows` vectors.

    A vector is never linked if its group is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Duplicate ids resolve to the valid vector with the smallest hash. Rows with a null id collapse into
    one unlinked row. Other columns are ignored, and empty input produces empty output.
    """
    group = col(group_column).cast("string") if group_column else lit("")
    is_float32 = embeddings.select(vector_column).dtypes[0][1] == "array<float>"
    vector = col(vector_column).cast("array<float>" if is_float32 else "array<double>")
    vectors = embeddings.select(
        *alias_columns(id=col(id_column).cast("long"), group=group, vector=vector)
    )
    digest = when(
        col("id").isNotNull(),
        concat(_vector_hash("vector"), col("group").cast("binary")),
    )
    hashed = materialize(vectors.withColumn("digest", digest), "vectors")
    is_valid = col("digest").isNotNull()
    members = materialize(
        deduplicate_by_id(hashed.select("id", "digest"), "digest"), "vector-ids"
    )

    digest_stats = (
        members.where(is_valid)
        .groupBy("digest")
        .agg(*alias_columns(id=F.min("id"), copies=count("*")))
    )
    deduplicated = (
        hashed.where(is_valid)
        .drop("id")
        .dropDuplicates(["digest"])
        .join(digest_stats, "digest")
    )
    axes = _compute_principal_axes(hashed.where(is_valid).select("vector"))
    binned = deduplicated.withColumns(
        {"dimensions": F.size("vector"), "bin": _bin_on_first_axis("vector", axes)}
    )
    representatives = materialize(binned, "distinct-vectors")

    def compare_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        accumulator = LinkAccumulator(batch)
        for left, right, same_block in iter_tile_blocks(batch, bounds):
            matrices = (
                _to_scaled_matrix(batch["vector"].take(side)) for side in (left, right)
            )
            for left_matches, right_matches in _links(
                *matrices, same_block, axes, threshold
            ):
                accumulator.add(left[left_matches], right[right_matches])
        yield accumulator.result()

    tallies = map_tiles(
        _tiles(representatives, threshold, block_rows),
        [*_GROUP_KEY, "low", "high"],
        compare_tiles,
        TALLY_SCHEMA,
    )
    return assign_duplicate_classes(members, representatives, tallies).toDF(
        id_column, "n_links", "component_id", "kept"
    )


def _vector_hash(vector_column: str) -> Column:
    """Return a 128-bit hash of each vector, or null if the vector is null, empty, all zeros or not finite."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        bounds = ragged.lengths_to_bounds(
            vectors.value_lengths().fill_null(0).to_numpy()
        )
        is_valid = (ragged.segment_sum(~np.isfinite(values), bounds) == 0) & (
            ragged.segment_sum(values != 0, bounds) > 0
        )
        digests = [
            xxhash.xxh3_128_digest(values[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(digests, pa.binary(), mask=~is_valid)

    return arrow_udf(hash_vectors, "BINARY")(vector_column)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled exactly by a power of two so squaring cannot overflow."""
    matrix = (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame) -> _PrincipalAxes:
    """Compute eigenvectors of the second-moment matrix, summed across tasks and uncentered to preserve cosines."""
    (n_dims,) = vectors.agg(mode(F.size("vector"), deterministic=True)).first()
    if n_dims is None:
        return _PrincipalAxes(np.empty((0, 0)))

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = sum(
            matrix.T @ matrix
            for matrix in (
                _l2_normalize(_to_scaled_matrix(batch["vector"])) for batch in batches
            )
        )
        if np.ndim(moments):
            lower_triangle = moments[np.tril_indices(n_dims)]
            yield pa.record_batch(
                {"cell": np.arange(len(lower_triangle)), "moment": lower_triangle}
            )

    partial_sums = vectors.where(F.size("vector") == n_dims).mapInArrow(
        sum_second_moments, "cell BIGINT, moment DOUBLE"
    )
    cell_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    moments = np.zeros((n_dims, n_dims))
    moments[np.tril_indices(n_dims)] = cell_sums["moment"].to_numpy()
    return _PrincipalAxes(np.linalg.eigh(moments).eigenvectors[:, ::-1].copy())


def _bin_on_first_axis(vector_column: str, axes: _PrincipalAxes) -> Column:
    def assign_bins(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        projections = np.empty(len(vectors))
        for size in np.unique(sizes):
            projections[sizes == size] = axes.rotated(
                _to_scaled_matrix(vectors.filter(sizes == size))
            )[:, 0]
        return pa.array(np.floor(projections * _BINS_PER_UNIT).astype(np.int32))

    return arrow_udf(assign_bins, "INT")(vector_column)


def _tiles(vectors: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Replicate each vector for every block that may contain a match, keyed by the tile's `low` and `high` blocks.

    Ranks come from a histogram of the first axis, which avoids sorting each group. The window only runs over
    that histogram (about 128 rows per group), and skewed bins are spread across blocks by hash.
    """
    bin_radius = math.ceil(
        math.sqrt(max(2 - 2 * threshold, 0) + _EPSILON) * _BINS_PER_UNIT
    )
    bin_window = Window.partitionBy(*_GROUP_KEY).orderBy("bin")

    def cumulative_count(bin_offset: int) -> Column:
        return zeroifnull(
            F.sum("count").over(
                bin_window.rangeBetween(Window.unboundedPreceding, bin_offset)
            )
        )

    def rank_to_block(rank: Column) -> Column:
        return floor(rank / block_rows)

    min_block = rank_to_block(cumulative_count(-bin_radius - 1))
    max_block = rank_to_block(cumulative_count(bin_radius) - 1)
    rank_columns = alias_columns(
        before=cumulative_count(-1), nearest=min_block, farthest=max_block
    )
    histogram = Lookup.stored(
        vectors.groupBy(*_GROUP_KEY, "bin").count().select("*", *rank_columns),
        "axis-histogram",
    )
    return (
        histogram.join(vectors, [*_GROUP_KEY, "bin"], spread_by="id", stored=True)
        .withColumn(
            "block", rank_to_block(col("before") + pmod(xxhash64("id"), col("count")))
        )
        .withColumn("other", explode(sequence("nearest", "farthest")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_GROUP_KEY, "low", "high", "block", "id", "copies", "vector")
    )


def _links(
    left: np.ndarray,
    right: np.ndarray,
    same_block: bool,
    axes: _PrincipalAxes,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (`left`, `right`) row index pairs whose cosine similarity meets the threshold."""
    left_rotated = axes.rotated(left)
    right_rotated = axes.rotated(right)
    n_leading_dims = max(_DIMENSIONS_AT_ONCE, left.shape[1] // 4)
    dim_stops = [
        *range(n_leading_dims, left.shape[1], _DIMENSIONS_AT_ONCE),
        left.shape[1],
    ]
    left_suffix_norms, right_suffix_norms = (
        {stop: np.linalg.norm(rotated[:, stop:], axis=1) for stop in dim_stops}
        for rotated in (left_rotated, right_rotated)
    )
    for row_offset in range(0, len(left), _ROWS_AT_ONCE):
        chunk = slice(row_offset, row_offset + _ROWS_AT_ONCE)
        dim = dim_stops[0]
        partial_dots = left_rotated[chunk, :dim] @ right_rotated[:, :dim].T
        is_candidate = (
            partial_dots
            + np.outer(left_suffix_norms[dim][chunk], right_suffix_norms[dim])
            >= threshold - _EPSILON
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, row_offset + 1) if same_block else is_candidate
        )
        rows, cosines = rows + row_offset, partial_dots[rows, columns]
        for dim, stop in zip(dim_stops, dim_stops[1:]):
            cosines += np.vecdot(
                left_rotated[rows, dim:stop], right_rotated[columns, dim:stop]
            )
            is_candidate = (
                cosines
                + left_suffix_norms[stop][rows] * right_suffix_norms[stop][columns]
                >= threshold - _EPSILON
            )
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            cosines = cosines[is_candidate]

        # Recompute borderline pairs from the unrotated vectors, since rounding in the rotation could flip the result.
        is_borderline = cosines < threshold + _EPSILON
        lhs = left[rows[is_borderline]]
        rhs = right[columns[is_borderline]]
        cosines[is_borderline] = np.vecdot(lhs, rhs) / np.sqrt(
            np.vecdot(lhs, lhs) * np.vecdot(rhs, rhs)
        )
        yield rows[cosines >= threshold], columns[cosines >= threshold]
