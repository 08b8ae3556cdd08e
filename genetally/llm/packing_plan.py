"""Sequence packing: assign the pieces of one pool of documents to training windows."""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, size: int) -> Iterator["Piece"]:
        """Split this piece into consecutive pieces of at most `size` tokens."""
        for offset in range(0, self.length, size):
            yield Piece(
                min(size, self.length - offset), self.document, self.start + offset
            )


@dataclass
class Window:
    size: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        return self.size - self.used

    @property
    def attention_cost(self) -> int:
        """The sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def plan_windows(
    lengths: Iterable[int], tiers: Sequence[int], close_gaps: bool
) -> Iterator[list[Window]]:
    """Yield the packed windows of each size tier, largest first. A piece belongs to the smallest tier that fits it."""
    pending = [Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    sizes = sorted(tiers, reverse=True)
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        pieces = sorted(part for piece in pending for part in piece.cut(size))
        tier_start = bisect_left(pieces, (next_size + 1,))
        windows, pending = (
            _pack_best_fit(reversed(pieces[tier_start:]), size),
            pieces[:tier_start],
        )
        _fill_with_whole_pieces(windows, pending)
        if close_gaps:
            _fill_with_split_pieces(windows, pending)
        if not next_size:
            windows += _pack_best_fit(pending, size)
        yield [window for window in windows if window.pieces]


def _pack_best_fit(pieces: Iterable[Piece], size: int) -> list[Window]:
    """Place each piece in the window with the smallest gap that fits it (best-fit bin packing)."""
    windows, gaps = [], []
    for piece in pieces:
        gap_index = bisect_left(gaps, (piece.length,))
        window_index = gaps.pop(gap_index)[1] if gap_index < len(gaps) else len(windows)
        if window_index == len(windows):
            windows.append(Window(size))
        windows[window_index].add(piece)
        if windows[window_index].gap:
            insort(gaps, (windows[window_index].gap, window_index))
    return windows


def _fill_with_whole_pieces(windows: list[Window], pending: list[Piece]) -> None:
    """Fill each gap with the longest pieces that fit, removing them from `pending`, which must be sorted."""
    for window in sorted(windows, key=lambda window: window.gap):
        while n_fitting := bisect_left(pending, (window.gap + 1,)):
            window.add(pending.pop(n_fitting - 1))


def _fill_with_split_pieces(windows: list[Window], pending: list[Piece]) -> None:
    """Fill the gaps by splitting as few pieces as possible, leaving every window either full or empty.

    When the smaller tiers run out of pieces, those of the emptiest window are redistributed. Pieces that do not
    end up in a full window remain in `pending` for the next tier.
    """
    unfilled = deque(
        sorted(
            (window for window in windows if window.gap), key=lambda window: window.gap
        )
    )
    while len(unfilled) > 1 or (unfilled and pending):
        if not pending:
            pending += _drain_window(unfilled.pop())
        piece, window = pending.pop(), unfilled[0]
        fill_length = min(piece.length, window.gap)
        window.add(piece._replace(length=fill_length))
        if fill_length < piece.length:
            pending.append(
                Piece(
                    piece.length - fill_length,
                    piece.document,
                    piece.start + fill_length,
                )
            )
        if not window.gap:
            unfilled.popleft()
    if unfilled:
        pending += _drain_window(unfilled.pop())


def _drain_window(window: Window) -> list[Piece]:
    pieces, window.pieces, window.used = window.pieces, [], 0
    return pieces


def plan_balanced_steps(
    windows: list[Window], n_devices: int, device_tokens: int
) -> Iterator[list[tuple[int, Window]]]:
    """Group one tier's windows into training steps, yielding the (device, window) pairs of each step.

    Each step takes windows of similar attention cost and assigns them to devices in snake order to avoid
    stragglers. Only the last step can have fewer tokens than the others.
    """
    by_cost = sorted(windows, key=lambda window: -window.attention_cost)
    per_step = n_devices * (device_tokens // windows[0].size) if windows else 1
    device_ids = [*range(n_devices), *reversed(range(n_devices))]
    for start in range(0, len(by_cost), per_step):
        yield [
            (device_ids[i % len(device_ids)], window)
            for i, window in enumerate(by_cost[start : start + per_step])
        ]
