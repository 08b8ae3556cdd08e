"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest common subsequence is kept. The
    gaps between anchors are then aligned in the same way, since more words are unique within a gap.
    """
    matches = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_unique_matches(text, text_span, template, template_span)
        )
        anchors = anchors or _find_fallback_match(
            text, text_span, template, template_span
        )
        if anchors:
            matches += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps += filter(all, new_gaps)
    return sorted(matches)


def _find_unique_matches(
    text: Sequence[Hashable],
    text_span: range,
    template: Sequence[Hashable],
    template_span: range,
) -> list[Match]:
    text_counts = Counter(text[text_span.start : text_span.stop])
    template_counts = Counter(template[template_span.start : template_span.stop])
    index_by_word = {
        template[i]: i for i in template_span if template_counts[template[i]] == 1
    }
    return [
        (i, index_by_word[text[i]])
        for i in text_span
        if text[i] in index_by_word and text_counts[text[i]] == 1
    ]


def _find_fallback_match(
    text: Sequence[Hashable],
    text_span: range,
    template: Sequence[Hashable],
    template_span: range,
) -> list[Match]:
    """Return the match closest to an already aligned boundary, if any, for a gap with no unique matches."""
    if text_span.start == template_span.start == 0:
        text_span, template_span = text_span[::-1], template_span[::-1]
    offset_by_word = {
        template[i]: offset for offset, i in reversed(list(enumerate(template_span)))
    }
    pairs = (
        (offset, offset_by_word[text[i]])
        for offset, i in enumerate(text_span)
        if text[i] in offset_by_word
    )
    nearest = min(pairs, key=sum, default=None)
    return [(text_span[nearest[0]], template_span[nearest[1]])] if nearest else []


def longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Find a longest subsequence with increasing second values by patience sorting. Expects pairs sorted by first value."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
