"""Encode text to BPE token ids and decode it back, matching the output of the `tokenizers` library.

The library is only used for normalization and pre-tokenization; token ids come from `PrefixBpe`. Neither operator
shuffles. Each returns one row per input row, passes null and duplicate ids through, and ignores other
columns. Null text or null token ids are treated as empty, and text is never truncated or padded.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from genetally.llm import ragged
from genetally.llm.prefix_bpe import PrefixBpe
from genetally.llm.texts import select_id_and_text, schema_with_id, slice_batches
from genetally.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    ChunkedEncoder,
    TokenizerFile,
    byte_level_alphabet,
    is_literal,
)


def encode(
    docs: DataFrame,
    file: TokenizerFile,
    *,
    decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return its id, `n_tokens` and `ids` (packed as little-endian uint32).

    Special tokens are not added, but any that appear literally in the text map to their ids. If `decoded` is set,
    a `decoded` column holds the round-tripped text, which shows where the tokenizer is lossy.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    schema = schema_with_id(
        texts, "ids BINARY, decoded STRING" if decoded else "ids BINARY"
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkedEncoder(file, _ChunkBpe(file).encode)
        decoder = _Decoder(file) if decoded else None
        for batch in slice_batches(batches):
            ids = encoder.encode(batch["text"])
            encoded = pa.record_batch({"id": batch["id"], "ids": ids})
            yield (
                encoded.append_column("decoded", decoder.decode(ids))
                if decoder
                else encoded
            )

    n_tokens = (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    return texts.mapInArrow(encode_partition, schema).select(
        col("id").alias(id_column), n_tokens, *schema.names[1:]
    )


def decode(
    encoded: DataFrame,
    file: TokenizerFile,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id and `decoded` text. Special tokens are kept, and out-of-vocabulary ids are skipped."""
    ids_df = encoded.select(
        col(id_column).alias("id"), col(ids_column).cast("binary").alias("ids")
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(file)
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"id": batch["id"], "decoded": decoder.decode(batch["ids"])}
            )

    return ids_df.mapInArrow(
        decode_partition, schema_with_id(ids_df, "decoded STRING")
    ).withColumnRenamed("id", id_column)


class _ChunkBpe:
    """Splits chunks into special tokens and words, and encodes each distinct word once."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings
        tokenizer = file.tokenizer()
        if "ByteLevel" not in str(settings["pre_tokenizer"]) or not all(
            map(is_literal, settings["added_tokens"])
        ):
            raise ValueError(
                "only byte-level tokenizers whose added tokens match literally are supported"
            )
        self._model = PrefixBpe(settings["model"], byte_level_alphabet())
        self._normalize = (
            tokenizer.normalizer.normalize_str if settings["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._as_one_word = file.plain_word_speller()
        self._specials = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._around_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

    def encode(self, chunks: list[str]) -> Iterable[bytes]:
        special_ids = np.array(list(self._specials.values()), TOKEN_ID_DTYPE)
        part_to_index = {
            token_id: index for index, token_id in enumerate(special_ids.tolist())
        }
        indices, bounds = [], [0]
        for chunk in chunks:
            word = self._as_one_word(chunk)
            for part in (word,) if word else self._parts(chunk):
                indices.append(part_to_index.setdefault(part, len(part_to_index)))
            bounds.append(len(indices))
        word_ids = ragged.to_binary_array(
            *self._model.encode(list(part_to_index)[len(special_ids) :])
        )
        ids = pa.concat_arrays(
            [
                ragged.to_binary_array(special_ids, np.arange(len(special_ids) + 1)),
                word_ids,
            ]
        )
        return ragged.concat_segments(
            ids.take(np.array(indices, np.int64)), np.array(bounds)
        ).to_numpy(zero_copy_only=False)

    def _parts(self, chunk: str) -> Iterator[str | int]:
        """Yield a chunk's words in the byte-level alphabet and its special tokens as ids."""
        for index, part in enumerate(self._around_specials(chunk)):
            if index % 2:
                yield self._specials[part]
            else:
                yield from (word for word, _ in self._split(self._normalize(part)))


class _Decoder:
    """Decodes token ids at the byte level, or joins tokens with spaces if the tokenizer file has no decoder."""

    def __init__(self, file: TokenizerFile):
        settings = file.settings
        self._restores_bytes = settings["decoder"] is not None
        if self._restores_bytes and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder is supported")
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        char_to_byte = (
            {char: byte for byte, char in enumerate(byte_level_alphabet())}
            if self._restores_bytes
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self._unknown = max(id_to_token) + 1
        self._spellings = pa.array(
            map(id_to_bytes.get, range(self._unknown + 1)), pa.binary()
        )

    def decode(self, column: pa.Array) -> pa.Array:
        ids, bounds = ragged.from_arrow(column, TOKEN_ID_DTYPE)
        tokens = self._spellings.take(np.minimum(ids, self._unknown))
        if tokens.null_count:
            bounds = ragged.lengths_to_bounds(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[bounds]
        token_lists = pa.ListArray.from_arrays(bounds, tokens.drop_null())
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        return pa.array(
            [
                data.decode(errors="replace")
                for data in pc.binary_join(token_lists, b"").to_pylist()
            ],
            pa.string(),
        )
