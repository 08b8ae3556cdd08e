"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers.models import BPE

from genetally.llm import bpe, queries
from genetally.llm.prefix_bpe import PrefixBpe
from genetally.llm.tokenizing import TOKEN_ID_DTYPE, ChunkedEncoder, TokenizerFile
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_table
from tests.support import sort_rows, collect_sorted_rows, require_sample_study

FRAGMENTS = [
    *" \n\t\r,.'!aAs1é漢😀İΣ́  　\x85\x1f",
    "'ll",
    "the",
    "</w>",
    "<|endoftext|>",
    "<|end",
    "  ",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request) -> TokenizerFile:
    return TokenizerFile.read(request.param)


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_prefix_bpe_matches_reference_for_random_merges(suffix):
    rng = random.Random(1)
    for _ in range(60):
        tokens, merges = list(dict.fromkeys(["a", "b", f"a{suffix}", f"b{suffix}"])), []
        for _ in range(25):
            left = rng.choice([token for token in tokens if ">" not in token])
            right = rng.choice(tokens)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        model = {"vocab": vocabulary, "merges": merges, "end_of_word_suffix": suffix}
        words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(40)]
        ids, bounds = PrefixBpe(model | {"type": "BPE"}, "ab").encode(words)
        expected = [
            [token.id for token in BPE(**model).tokenize(word)] for word in words
        ]
        assert [
            word_ids.tolist() for word_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_token_ids_and_decoded_text_match_reference(spark, file):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_random_texts(3000), 100),
        (99, "ab" * 60_000),
    ]
    tokenizer = file.tokenizer()
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), as_bytes(ids), tokenizer.decode(ids, False))
        for doc_id, ids in encoded
    ]
    assert collect_sorted_rows(
        bpe.encode(documents(spark, rows), file, decoded=True)
    ) == sort_rows(expected)


def test_decode_matches_reference_for_random_ids(spark, file):
    rng = random.Random(2)
    tokenizer = file.tokenizer()
    id_lists = [
        [rng.choice([rng.randrange(300), rng.randrange(52_000)]) for _ in range(n % 9)]
        for n in range(300)
    ]
    rows = [(None, None), *enumerate(map(as_bytes, id_lists))]
    encoded_df = spark.createDataFrame(rows, "doc_id LONG, ids BINARY").coalesce(1)
    expected = [
        (None, ""),
        *enumerate(
            tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
        ),
    ]
    assert collect_sorted_rows(bpe.decode(encoded_df, file)) == sort_rows(expected)


@pytest.mark.parametrize(
    "pre_tokenizer",
    [None, {"type": "Metaspace", "replacement": "_"}],
    ids=["own", "unknown"],
)
def test_chunked_encoding_preserves_token_ids(file, pre_tokenizer, monkeypatch):
    monkeypatch.setattr("genetally.llm.tokenizing._MEMO_BYTES", 1000)
    file = (
        TokenizerFile(json.dumps(file.settings | {"pre_tokenizer": pre_tokenizer}))
        if pre_tokenizer
        else file
    )
    encoder = ChunkedEncoder.of_library(file)
    tokenizer = file.tokenizer()
    texts = generate_random_texts(3000)
    assert file.cuts_after_words() == (pre_tokenizer is None)
    for batch in (texts, texts[:50], [""]):
        assert encoder.encode(pa.array(batch)).to_pylist() == [
            as_bytes(tokenizer.encode(text).ids) for text in batch
        ]


def test_prefix_bpe_rejects_unsupported_models():
    with pytest.raises(ValueError, match="dropout"):
        PrefixBpe({"type": "BPE", "vocab": {"a": 0}, "merges": [], "dropout": 0.1}, "a")
    with pytest.raises(ValueError, match="from earlier ones"):
        PrefixBpe(
            {
                "type": "BPE",
                "vocab": {"a": 0, "aa": 1, "aaa": 2},
                "merges": ["aa a", "a a"],
            },
            "a",
        )


def test_empty_input_returns_no_rows(spark):
    file = TokenizerFile.read("byte_bpe_50k.json")
    assert bpe.decode(bpe.encode(documents(spark, []), file), file).collect() == []


def test_query_matches_reference_on_sample_corpus(spark):
    data_dir = require_sample_study("sf0.001")
    tokenizer = TokenizerFile.read("word_bpe_49k.json").tokenizer()
    encoded = [
        (row["doc_id"], tokenizer.encode(row["text"]).ids)
        for row in read_sample_table(data_dir, "documents")
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256(as_bytes(ids)).hexdigest(),
            sha256(tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in encoded
    )
