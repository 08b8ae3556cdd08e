"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

Two properties make the usual merge loop unnecessary (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). First, dropping the last token of an encoding gives the encoding of the remaining prefix. Second, a token
sequence is a valid encoding if and only if every adjacent pair is compatible, that is, encodes to itself. So exactly
one of the tokens that end a prefix is compatible with the last token of the text before it.

An Aho-Corasick automaton over the vocabulary finds the tokens that are suffixes of each prefix. The compatible
token is stored, and its length serves as a backpointer to the preceding prefix.
"""

import math
from collections.abc import Sequence

import ahocorasick
import numpy as np

from genetally.llm.tokenizing import TOKEN_ID_DTYPE

# Byte-level vocabularies map whitespace to other characters, so these sentinels never occur in a token.
_WORD_END, _BETWEEN_WORDS = "\t", " "
_NO_TOKEN = _UNMERGED = -1
_PAIR_CACHE_SIZE = 500_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class PrefixBpe:
    """Byte-level BPE encoder built from the `model` entry of a tokenizer file."""

    def __init__(self, model: dict, alphabet: Sequence[str]):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        self._word_end = _WORD_END if suffix else ""
        base_tokens = {char: char for char in alphabet} | {
            char + suffix: char + self._word_end for char in alphabet
        }
        if not base_tokens.keys() <= vocabulary.keys():
            raise ValueError("the vocabulary must have a token for every byte")

        self._id_limit = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origin = {
            vocabulary[base_token]: (_UNMERGED, _NO_TOKEN, _NO_TOKEN)
            for base_token in base_tokens
        }
        self._verdicts: dict[int, bool] = {}
        patterns = {
            vocabulary[base_token]: pattern
            for base_token, pattern in base_tokens.items()
        }
        seen_tokens = set(patterns)
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[parts[0]]
            right = vocabulary[parts[1]]
            token = vocabulary["".join(parts)]
            if (
                left not in seen_tokens
                or right not in seen_tokens
                or token in seen_tokens
            ):
                raise ValueError("every merge must make a new token from earlier ones")
            seen_tokens.add(token)
            # If earlier merges always preempt this one, the token is unreachable and must not be matched.
            if left in patterns and right in patterns and self.compatible(left, right):
                patterns[token], self._origin[token] = patterns[left] + patterns[
                    right
                ], (rank, left, right)
            self._rank_of_pair[left, right] = rank

        self._automaton, self._lengths = ahocorasick.Automaton(), [0] * self._id_limit
        for token, pattern in patterns.items():
            self._automaton.add_word(pattern, (token, len(pattern)))
            self._lengths[token] = len(pattern)
        self._automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Their merges are undone in reverse order to check whether a merge across the boundary would apply first.
        Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank != _UNMERGED:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words in the byte-level alphabet in linear time, returning token ids and per-word bounds."""
        text = _BETWEEN_WORDS + (self._word_end + _BETWEEN_WORDS).join([*words, ""])
        last_tokens = self._last_tokens(text)
        lengths = self._lengths
        reversed_tokens, end = [], len(text) - 1
        while end >= 0:
            token = last_tokens[end]
            reversed_tokens.append(token)
            end -= 1 if token == _NO_TOKEN else lengths[token]
        tokens = np.array(reversed_tokens)[::-1]
        separators = np.flatnonzero(tokens == _NO_TOKEN)
        return tokens[tokens != _NO_TOKEN].astype(
            TOKEN_ID_DTYPE
        ), separators - np.arange(len(separators))

    def _last_tokens(self, text: str) -> list[int]:
        """Return the last token of the word prefix ending at each position."""
        last_tokens = [_NO_TOKEN] * len(text)
        pair_cache = self._verdicts
        id_limit = self._id_limit
        resolved_end = 0
        for end, (token, length) in self._automaton.iter(text):
            if end == resolved_end:
                continue
            prev_token = last_tokens[end - length]
            is_compatible = prev_token == _NO_TOKEN or pair_cache.get(
                prev_token * id_limit + token
            )
            if is_compatible is None:
                if len(pair_cache) >= _PAIR_CACHE_SIZE:
                    pair_cache.clear()
                is_compatible = pair_cache[prev_token * id_limit + token] = (
                    self.compatible(prev_token, token)
                )
            if is_compatible:
                last_tokens[end], resolved_end = token, end
        return last_tokens
