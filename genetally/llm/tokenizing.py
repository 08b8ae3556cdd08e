"""Tokenizer loading and cached tokenization whose cost scales with the number of distinct words.

Texts are split into chunks at boundaries where the tokenizer always splits. Each task tokenizes a
distinct chunk once and concatenates the chunks' token ids for each text. Ids are serialized as binary
values of little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
"""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from genetally.llm import ragged

TOKEN_ID_DTYPE = np.dtype("<u4")

# Tokenizer pipeline steps that never produce a token extending past the end of a word.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_BYTE_LEVEL_PIPELINES = ([_BYTE_SPLITTER], [_WORD_SPLITTER, _BYTE_MAPPING])

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SPACES, _STOPS = b" \n", b",."
# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_MEMO_BYTES, _MEMO_ENTRY_BYTES = 96 * 2**20, 150


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` JSON file, serialized with tasks so executors need no local copy."""

    content: str

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file on the driver. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def settings(self) -> dict:
        return json.loads(self.content)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def cuts_after_words(self) -> bool:
        """Return whether encoding chunk by chunk is known to produce the same ids as encoding the whole text."""
        settings = self.settings
        return (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in _get_pipeline_steps(settings["normalizer"], "normalizers")
            )
            and _get_pipeline_steps(settings["pre_tokenizer"], "pretokenizers")
            in _BYTE_LEVEL_PIPELINES
            and all(is_literal(token) for token in settings["added_tokens"])
            and not any(
                set(token["content"].encode()) & set(_SPACES + _STOPS)
                for token in settings["added_tokens"]
            )
        )

    def plain_word_speller(self) -> Callable[[str], str | None]:
        """Return a fast-path pre-tokenizer for chunks guaranteed to remain one word. It returns None for others.

        Most chunks qualify, and normalizing and splitting them would take longer than encoding them.
        """
        settings = self.settings
        steps = _get_pipeline_steps(settings["pre_tokenizer"], "pretokenizers")
        has_wordlike_added_token = any(
            _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            for token in settings["added_tokens"]
        )
        if has_wordlike_added_token or not self.cuts_after_words():
            return lambda chunk: None
        should_lowercase = {"type": "Lowercase"} in _get_pipeline_steps(
            settings["normalizer"], "normalizers"
        )
        prefix_to_strip = " " if _WORD_SPLITTER in steps else ""
        alphabet = byte_level_alphabet()

        def pre_tokenize(chunk: str) -> str | None:
            if _PLAIN_WORD_PATTERN.fullmatch(chunk):
                word = (chunk.lower() if should_lowercase else chunk).removeprefix(
                    prefix_to_strip
                )
                return codecs.charmap_decode(word.encode(), "strict", alphabet)[0]
            return None

        return pre_tokenize


def is_literal(added_token: dict) -> bool:
    """Return whether an added token matches only its exact characters, regardless of context."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def byte_level_alphabet() -> str:
    """Return the byte-level alphabet indexed by byte value.

    Printable bytes map to themselves, and the rest map to consecutive code points starting at 256.
    """
    alphabet = sorted(ByteLevel.alphabet())
    remapped_chars = (char for char in alphabet if ord(char) >= 256)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(remapped_chars)
        for byte in range(256)
    )


def _get_pipeline_steps(stage: dict | None, key: str) -> list[dict]:
    steps = stage.get(key, [stage]) if stage else []
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


class ChunkedEncoder:
    """Encodes texts with `encode_chunks`, caching results up to a fixed memory limit.

    If the tokenizer is not known to split at word boundaries, each text is treated as a single chunk.
    """

    def __init__(
        self,
        tokenizer_file: TokenizerFile,
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
    ):
        self._cuts_after_words = tokenizer_file.cuts_after_words()
        self._encode_chunks = encode_chunks
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def of_library(cls, tokenizer_file: TokenizerFile) -> "ChunkedEncoder":
        """Create an encoder backed by the `tokenizers` library. No special tokens are added."""
        tokenizer = tokenizer_file.tokenizer()
        pre_tokenize = tokenizer_file.plain_word_speller()
        tokenize_word = tokenizer.model.tokenize

        def encode_chunk(chunk: str) -> bytes:
            if word := pre_tokenize(chunk):
                ids = [token.id for token in tokenize_word(word)]
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            return array(TOKEN_ID_DTYPE.char, ids).tobytes()

        return cls(tokenizer_file, lambda chunks: map(encode_chunk, chunks))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = ragged.from_arrow(texts)
        is_boundary = (
            _word_end_mask(data)
            if self._cuts_after_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = ragged.to_binary_array(data, chunk_bounds).dictionary_encode()
        ids = self._ids_of(
            chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        return ragged.concat_segments(
            ids.take(chunks.indices), np.searchsorted(chunk_bounds, text_bounds)
        )

    def _ids_of(self, chunks: list[str]) -> pa.Array:
        if self._known_bytes > _MEMO_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        cache_misses = [chunk for chunk in chunks if chunk not in cache]
        encoded = list(self._encode_chunks(cache_misses))
        cache.update(zip(cache_misses, encoded, strict=True))
        self._known_bytes += (
            sum(map(len, cache_misses))
            + sum(map(len, encoded))
            + _MEMO_ENTRY_BYTES * len(cache_misses)
        )
        return pa.array([cache[chunk] for chunk in chunks], pa.large_binary())


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends: a space or newline after non-whitespace, or a comma or period after an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets, punctuation_offsets = (
        np.flatnonzero((data == byte_a) | (data == byte_b))
        for byte_a, byte_b in (_SPACES, _STOPS)
    )
    previous_bytes = data[space_offsets - 1]
    may_be_unicode_space = (previous_bytes >= 0x80) & np.isin(
        data[np.maximum(space_offsets - 2, 0)], _UNICODE_SPACE_BYTES
    )
    is_boundary[space_offsets] = (previous_bytes > ord(" ")) & ~may_be_unicode_space
    lowercased = data[punctuation_offsets - 1] | 0x20
    is_boundary[punctuation_offsets] = (lowercased >= ord("a")) & (
        lowercased <= ord("z")
    )
    return is_boundary
