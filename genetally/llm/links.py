"""Group linked rows into duplicate classes by verifying pairs in tiles, without materializing the pairs.

A tile is either one bounded block of rows or two blocks compared with each other. For each row, it emits only
the link count and the smallest id connected to that row within the tile. A group of `n` near-duplicates
therefore produces about `n` rows per block instead of `n * n`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, zeroifnull
from pyspark.sql.types import StructType

from genetally.cluster import materialize, repartition_by_keys
from genetally.functions.general import alias_columns
from genetally.llm.texts import release_freed_memory
from genetally.operators.components import find_component_roots
from genetally.operators.joins import Lookup

TALLY_SCHEMA = "id BIGINT, links BIGINT, root BIGINT"


def deduplicate_by_id(df: DataFrame, *order_by: str) -> DataFrame:
    """Keep the first row per `id`, sorted by `order_by`. Rows are partially deduplicated before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(*map(asc_nulls_last, order_by))
    )
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func(batch, bounds)` to batches of complete tiles, with each tile sorted by `id`.

    Most tiles have only a few rows, so they share Arrow batches to amortize the per-batch overhead.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            tile_starts = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
            if len(tile_starts) > 1:
                yield from func(batch[: tile_starts[-1]], tile_starts)
            pending = [batch[tile_starts[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))
        release_freed_memory()

    return (
        repartition_by_keys(df, *keys)
        .sortWithinPartitions(*keys, "id")
        .mapInArrow(process_partition, schema)
    )


def iter_tile_blocks(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield the row indices of each tile's `low` and `high` blocks, and whether they are the same block."""
    block, low, high = (batch[name].to_numpy() for name in ("block", "low", "high"))
    for start, end in zip(bounds[:-1], bounds[1:]):
        rows = np.arange(start, end)
        if low[start] == high[start]:
            yield rows, rows, True
        else:
            is_low = block[start:end] == low[start]
            if is_low.any() and not is_low.all():
                yield rows[is_low], rows[~is_low], False


class LinkAccumulator:
    """Counts links between a batch's rows, weighted by `copies`, and tracks connected components with union-find."""

    def __init__(self, batch: pa.RecordBatch):
        self._ids = batch["id"].to_numpy()
        self._copies = batch["copies"].to_numpy()
        self._links = np.zeros(len(batch), np.int64)
        self._root = np.arange(len(batch))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        if not len(left):
            return
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while len(left):
            left = self._roots_of(left)
            right = self._roots_of(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))

    def _roots_of(self, rows: np.ndarray) -> np.ndarray:
        parents = self._root[rows]
        while ((grandparents := self._root[parents]) != parents).any():
            self._root[rows] = parents = grandparents
        return parents

    def result(self) -> pa.RecordBatch:
        rows = np.flatnonzero(self._links)
        roots = self._ids[self._roots_of(rows)]
        return pa.record_batch(
            {"id": self._ids[rows], "links": self._links[rows], "root": roots}
        )


def assign_duplicate_classes(
    members_df: DataFrame, representatives_df: DataFrame, link_counts_df: DataFrame
) -> DataFrame:
    """Return each member's `id`, `n_links`, `class_id` and `kept`, which is true for the smallest id in a class.

    `members_df` has an `id` and a `digest` shared by exact duplicates. Rows with a null digest have no links.
    `representatives_df` has the smallest `id` and the number of `copies` per digest. Only these rows were compared.
    """
    link_counts_df = materialize(link_counts_df, "link-tallies")
    link_totals_df = link_counts_df.groupBy("id").agg(F.sum("links").alias("links"))
    roots_df = find_component_roots(link_counts_df.select("id", "root")).toDF(
        "id", "root"
    )
    class_columns = alias_columns(
        n_links=col("copies") - 1 + zeroifnull("links"), class_id=coalesce("root", "id")
    )
    classes_df = (
        representatives_df.join(link_totals_df, "id", "left")
        .join(roots_df, "id", "left")
        .select("digest", *class_columns)
    )
    class_lookup = Lookup.stored(classes_df.where(col("n_links") > 0), "linked-classes")
    class_id = coalesce("class_id", "id")
    return class_lookup.join(
        members_df.select("id", "digest"),
        ["digest"],
        "left",
        spread_by="id",
        stored=True,
    ).select(
        "id",
        *alias_columns(
            n_links=zeroifnull("n_links"),
            class_id=class_id,
            kept=class_id.eqNullSafe(col("id")),
        ),
    )
