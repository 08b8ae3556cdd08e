import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genetally.llm import queries
from genetally.llm.packing import PackingOptions, pack, build_training_sequences
from genetally.llm.packing_plan import Piece, plan_balanced_steps, plan_windows
from genetally.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
)
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_settings,
    require_sample_study,
)


@pytest.fixture(scope="module")
def file() -> TokenizerFile:
    return TokenizerFile.read("byte_bpe_50k.json")


def group_and_assert_contiguous(
    pieces: list, group_key: str, offset_field: str
) -> dict:
    """Group pieces by `group_key` and assert that each group is contiguous in `offset_field`, starting at 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: getattr(piece, offset_field)):
        groups[getattr(piece, group_key)].append(piece)
    for group in groups.values():
        assert [getattr(piece, offset_field) for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(1, 150), max_size=40),
    st.sets(st.integers(1, 64), min_size=1, max_size=4),
    st.booleans(),
)
def test_plan_assigns_each_token_exactly_once(lengths, tiers, close_gaps):
    windows = [
        window
        for tier in plan_windows(lengths, list(tiers), close_gaps)
        for window in tier
    ]
    by_document = group_and_assert_contiguous(
        [piece for window in windows for piece in window.pieces], "document", "start"
    )
    assert [
        sum(piece.length for piece in by_document[doc_idx])
        for doc_idx in range(len(lengths))
    ] == lengths
    assert all(
        0 < sum(piece.length for piece in window.pieces) == window.used <= window.size
        for window in windows
    )
    if close_gaps:
        assert sum(window.gap > 0 for window in windows) <= 1
    else:
        assert all(
            len(by_document[doc_idx]) == -(-length // max(tiers))
            for doc_idx, length in enumerate(lengths)
        )


def test_assigns_tiers_by_length_and_fills_gaps_with_short_documents():
    long_windows, short_windows = plan_windows(
        [13, 9, 7, 3, 2, 2], [4, 16], close_gaps=True
    )
    assert [window.pieces for window in long_windows] == [
        [Piece(13, 0, 0), Piece(3, 3, 0)],
        [Piece(9, 1, 0), Piece(7, 2, 0)],
    ]
    assert [window.pieces for window in short_windows] == [
        [Piece(2, 5, 0), Piece(2, 4, 0)]
    ]


def test_plan_balances_device_load_and_splits_few_documents():
    rng = random.Random(0)
    lengths = [min(1 + int(rng.lognormvariate(6, 1)), 2048) for _ in range(5000)]
    tiers = list(plan_windows(lengths, [128, 512, 2048], close_gaps=True))
    busy_time = 0
    elapsed_time = 0
    for step in (
        step for tier in tiers for step in list(plan_balanced_steps(tier, 4, 2048))[:-1]
    ):
        devices, windows = zip(*step)
        assert (
            np.bincount(devices, [window.size for window in windows]).tolist()
            == [2048] * 4
        )
        costs = np.bincount(devices, [window.attention_cost for window in windows])
        busy_time = busy_time + costs.mean()
        elapsed_time = elapsed_time + costs.max()
    assert busy_time > 0.98 * elapsed_time
    assert (
        len(
            {
                piece.document
                for tier in tiers
                for window in tier
                for piece in window.pieces
                if piece.start
            }
        )
        < 100
    )


def test_pieces_reconstruct_every_document_across_pools(spark, file):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(60))]
        )
    )
    small_batch_session = create_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    )
    packed_df = pack(
        documents(small_batch_session, rows),
        file,
        PackingOptions(7, tiers=(32, 256), pool_tokens=3000),
    )
    pieces = packed_df.collect()
    tokenizer = file.tokenizer()
    by_document = group_and_assert_contiguous(pieces, "doc_id", "start")
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 7]
        assert (
            np.frombuffer(
                b"".join(piece.ids for piece in by_document[doc_id]), TOKEN_ID_DTYPE
            ).tolist()
            == ids
        )
        assert {piece.doc_tokens for piece in by_document[doc_id]} == {len(ids)}
    for *_, last in group_and_assert_contiguous(
        pieces, "sequence_id", "offset"
    ).values():
        assert last.offset + last.length <= last.window_size
    assert len({(piece.step_id, piece.window_size) for piece in pieces}) == len(
        {piece.step_id for piece in pieces}
    )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_packs_null_and_duplicate_ids_regardless_of_order_within_partition(spark, file):
    forward_df, reversed_df = (
        documents(spark, make_edge_case_rows()[::step]).coalesce(1) for step in (1, -1)
    )
    pieces = collect_sorted_rows(pack(forward_df, file, PackingOptions(1)))
    assert pieces == collect_sorted_rows(pack(reversed_df, file, PackingOptions(1)))
    assert sum(start == 0 for _, start, *_ in pieces) == len(make_edge_case_rows())


def test_sequences_concatenate_pieces_and_pad_to_window_size(spark, file):
    docs_df = documents(spark, [(1, "a b c d"), (2, "e"), (3, "f g")]).coalesce(1)
    sequences_df = build_training_sequences(
        pack(docs_df, file, PackingOptions(1, tiers=(4, 8), close_gaps=False)), pad_id=0
    )
    tokenizer = file.tokenizer()
    rows = collect_sorted_rows(sequences_df, "window_size", "piece_lengths", "ids")
    decoded = [
        (size, lengths, tokenizer.decode(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()))
        for size, lengths, ids in rows
    ]
    eos = tokenizer.id_to_token(1)
    pad = tokenizer.id_to_token(0)
    assert decoded == [
        (4, [2], f"e{eos}{pad}{pad}"),
        (8, [5, 3], f"a b c d{eos}f g{eos}"),
    ]


def test_empty_input_returns_no_rows(spark, file):
    assert pack(documents(spark, []), file, PackingOptions(1)).collect() == []


def test_query_packs_all_tokens_in_sample_corpus(spark, file):
    data_dir = require_sample_study("sf0.001")
    tokenizer = file.tokenizer()
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 1]
        for row in read_sample_table(data_dir, "documents")
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start :][: piece.length], TOKEN_ID_DTYPE
            )
        )
    lengths = [
        last.offset + last.length
        for *_, last in group_and_assert_contiguous(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert sum(length not in (128, 512, 2048) for length in lengths) <= 1
