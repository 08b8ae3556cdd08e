"""Hierarchical multi-length packing of documents into training sequences (based on Wang et al., 2025).

Documents are bucketed into several context sizes, or tiers, so short documents avoid the cost of long windows.
Each tier is bin-packed by best fit, its gaps are filled from shorter tiers, and its sequences are grouped into
steps of equal size and similar cost. Each task packs its own partition one bounded pool of documents at a time,
so every text is tokenized once and tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from genetally.functions.general import alias_columns
from genetally.llm import ragged
from genetally.llm.packing_plan import plan_balanced_steps, plan_windows
from genetally.llm.texts import (
    select_id_and_text,
    release_freed_memory,
    schema_with_id,
    slice_batches,
)
from genetally.llm.tokenizing import TOKEN_ID_DTYPE, ChunkedEncoder, TokenizerFile

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window_size",
    "step_id",
    "device",
)
_IDS_PER_PARTITION = 2**32


@dataclass(frozen=True)
class PackingOptions:
    """Sequence packing configuration.

    - `end_id` is the token id appended to each document.
    - `tiers` are the context sizes. The largest is also the per-step token budget for each of the `devices`.
    - `close_gaps` splits a few documents to fill the remaining gaps, so that at most one sequence per pool
      needs padding. When disabled, only documents longer than the largest tier are split.
    - `pool_tokens` and `pool_documents` bound task memory. A pool is packed once it reaches either limit.
    """

    end_id: int
    tiers: tuple[int, ...] = (128, 512, 2048)
    devices: int = 8
    close_gaps: bool = True
    pool_tokens: int = 6 * 2**20
    pool_documents: int = 100_000

    def __post_init__(self):
        if (
            len(set(self.tiers)) != len(self.tiers)
            or min(self.tiers, default=0) < 1
            or self.devices < 1
        ):
            raise ValueError(
                "packing needs different positive tiers and at least one device"
            )


def pack(
    docs: DataFrame,
    tokenizer_file: TokenizerFile,
    options: PackingOptions,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Every token is in exactly one piece.

    - `start`, `length`, `doc_tokens`: the piece's offset and length in its document, and the document's length.
    - `sequence_id`, `offset`, `window_size`: the piece's sequence, its offset in it, and the sequence's tier.
    - `step_id`, `device`: the sequence's training step and assigned device. Each step uses a single tier.
    - `ids`: the piece's token ids, as little-endian unsigned 32-bit integers.

    Sequence and step ids are unique but not consecutive. They depend on the input partitioning, but not on row
    order within a partition: ties are broken by id and text, so task retries are deterministic.

    A null or empty text yields only the end token, and a very long text spans multiple sequences. All rows are
    packed, including those with null or duplicate ids. Other columns are ignored. Empty input returns no rows.
    """
    texts_df = select_id_and_text(docs, id_column, text_column).sortWithinPartitions(
        "id", "text"
    )
    schema = schema_with_id(
        texts_df,
        ", ".join([*(f"{name} BIGINT" for name in _PLACEMENT_COLUMNS), "ids BINARY"]),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = step_ids = None
        for pool in _iter_tokenized_pools(
            batches, ChunkedEncoder.of_library(tokenizer_file), options
        ):
            if sequence_ids is None:
                first_id = pool["partition"][0].as_py() * _IDS_PER_PARTITION
                sequence_ids = count(first_id)
                step_ids = count(first_id)
            yield from _pack_pool(pool, options, sequence_ids, step_ids)
        release_freed_memory()

    pieces_df = texts_df.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )
    return pieces_df.withColumnRenamed("id", id_column)


def build_training_sequences(pieces_df: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate the output of `pack` into one row per sequence, ready for a trainer to load.

    `ids` are padded to `window_size` with `pad_id`, and `piece_lengths` defines the attention mask boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    group_keys = ["step_id", "device", "sequence_id", "window_size"]
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    n_bytes = (col("window_size") * TOKEN_ID_DTYPE.itemsize).cast("int")
    pad_bytes = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    sequence_columns = alias_columns(
        ids=rpad(concatenated_ids, n_bytes, pad_bytes),
        piece_lengths=col("pieces.length"),
    )
    return (
        pieces_df.groupBy(*group_keys)
        .agg(sorted_pieces)
        .select(*group_keys, *sequence_columns)
    )


def _iter_tokenized_pools(
    batches: Iterable[pa.RecordBatch], encoder: ChunkedEncoder, options: PackingOptions
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield them in bounded pools, with `text` replaced by token `ids`."""
    buffer, n_tokens = [], 0
    for batch in slice_batches(batches):
        token_ids, bounds = ragged.from_arrow(
            encoder.encode(batch["text"]), TOKEN_ID_DTYPE
        )
        ids_with_eos = ragged.to_binary_array(
            np.insert(token_ids, bounds[1:], options.end_id),
            bounds + np.arange(len(bounds)),
        )
        # Copy the key columns, since a slice would keep the whole input batch in memory.
        keys = batch.select(["id", "partition"]).take(np.arange(len(batch)))
        buffer.append(keys.append_column("ids", ids_with_eos))
        n_tokens += len(token_ids) + len(batch)
        if (
            n_tokens >= options.pool_tokens
            or sum(map(len, buffer)) >= options.pool_documents
        ):
            pool = pa.concat_batches(buffer)
            buffer = []
            n_tokens = 0
            yield pool
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pool: pa.RecordBatch,
    options: PackingOptions,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[pa.RecordBatch]:
    token_ids, bounds = ragged.from_arrow(pool["ids"], TOKEN_ID_DTYPE)
    placements = np.array(
        list(
            _iter_placements(np.diff(bounds).tolist(), options, sequence_ids, step_ids)
        ),
        np.int64,
    )
    doc_indices, starts, lengths = placements.T[:3]
    for start, end in ragged.iter_chunk_ranges(
        ragged.lengths_to_bounds(lengths), ragged.SLICE_BYTES // TOKEN_ID_DTYPE.itemsize
    ):
        chunk = slice(start, end)
        chunk_tokens = token_ids[
            ragged.concat_ranges(
                bounds[doc_indices[chunk]] + starts[chunk], lengths[chunk]
            )
        ]
        yield pa.record_batch(
            {"id": pool["id"].take(doc_indices[chunk])}
            | dict(zip(_PLACEMENT_COLUMNS, placements[chunk].T[1:]))
            | {
                "ids": ragged.to_binary_array(
                    chunk_tokens, ragged.lengths_to_bounds(lengths[chunk])
                )
            }
        )


def _iter_placements(
    doc_lengths: list[int],
    options: PackingOptions,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's document index in the pool, followed by its `_PLACEMENT_COLUMNS` values."""
    for tier in plan_windows(doc_lengths, options.tiers, options.close_gaps):
        for step, step_id in zip(
            plan_balanced_steps(tier, options.devices, max(options.tiers)), step_ids
        ):
            for (device, window), sequence_id in zip(step, sequence_ids):
                offset = 0
                for length, doc_index, start in window.pieces:
                    yield doc_index, start, length, doc_lengths[
                        doc_index
                    ], sequence_id, offset, window.size, step_id, device
                    offset += length
