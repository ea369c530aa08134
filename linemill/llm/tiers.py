"""Bin packing of one shard's documents into context windows of multiple sizes."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from linemill.llm.bins import OpenBins


@dataclass(frozen=True)
class TierConfig:
    """Context sizes in ascending order, and the smallest gap worth splitting a document to fill.

    Only windows of the longest size are ever padded. A shorter window is used only if it is full.
    """

    lengths: tuple[int, ...] = (256, 512, 1024)
    min_cut: int = 32

    def __post_init__(self) -> None:
        if not self.lengths or list(self.lengths) != sorted(set(self.lengths)):
            raise ValueError(
                "give at least one length, and the lengths in rising order"
            )
        if min(self.lengths[0], self.min_cut) < 1:
            raise ValueError("lengths and min_cut must be at least 1")


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens of a document, beginning at token offset ``start``."""

    document: int
    start: int
    length: int


class ContextWindow:
    """The ordered document chunks that make up one sequence."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.room = capacity, capacity
        self.pieces: list[DocumentChunk] = []

    def add(self, chunk: DocumentChunk) -> list[DocumentChunk]:
        """Append as much of the chunk as fits and return the remainder, if any."""
        n_added = min(chunk.length, self.room)
        self.pieces.append(DocumentChunk(chunk.document, chunk.start, n_added))
        self.room -= n_added
        n_remaining = chunk.length - n_added
        return (
            [DocumentChunk(chunk.document, chunk.start + n_added, n_remaining)]
            if n_remaining
            else []
        )


def plan_windows(doc_lengths: Sequence[int], tiers: TierConfig) -> list[ContextWindow]:
    """Plan windows that cover every token exactly once, given the document lengths.

    Each document goes to the shortest tier it fits in. If it fits in none, full windows are split
    off first. From the longest tier down, each tier packs its own chunks, fills gaps with whole
    chunks from shorter tiers, and closes the remaining large gaps by splitting chunks. Chunks from
    shorter windows that are still not full are repacked into windows of the longest size.
    """
    max_length = tiers.lengths[-1]
    chunks_by_tier: list[list[DocumentChunk]] = [[] for _ in tiers.lengths]
    for doc_index, n_tokens in enumerate(doc_lengths):
        for start in range(0, n_tokens, max_length):
            chunk = DocumentChunk(doc_index, start, min(max_length, n_tokens - start))
            chunks_by_tier[bisect_left(tiers.lengths, chunk.length)].append(chunk)

    windows, promoted_chunks = [], []
    for capacity in reversed(tiers.lengths):
        packer = _TierPacker(capacity)
        packer.pack(chunks_by_tier.pop())
        chunks_by_tier = [
            packer.fill_from(chunks) for chunks in reversed(chunks_by_tier)
        ][::-1]
        for window in packer.close_gaps(tiers.min_cut):
            if window.room and capacity < max_length:
                promoted_chunks += window.pieces
            else:
                windows.append(window)
    packer = _TierPacker(max_length)
    packer.pack(promoted_chunks)
    return windows + packer.close_gaps(tiers.min_cut)


class _TierPacker:
    """Best-fit-decreasing bin packer for windows of a single size."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._open = OpenBins(capacity)
        self._windows: list[ContextWindow] = []

    def pack(self, chunks: Iterable[DocumentChunk]) -> None:
        """Place all chunks, opening new windows as needed."""
        for chunk in _sort_by_length_desc(chunks):
            if not self._fit(chunk):
                self._windows.append(ContextWindow(self._capacity))
                self._put(len(self._windows) - 1, chunk)

    def fill_from(self, chunks: Iterable[DocumentChunk]) -> list[DocumentChunk]:
        """Place the chunks that fit into existing gaps and return the rest."""
        return [chunk for chunk in _sort_by_length_desc(chunks) if not self._fit(chunk)]

    def close_gaps(self, min_cut: int) -> list[ContextWindow]:
        """Split up the emptiest windows to fill gaps of at least ``min_cut``; return the result."""
        closed = [window for window in self._windows if window.room < min_cut]
        underfilled = (window for window in self._windows if window.room >= min_cut)
        pending = deque(sorted(underfilled, key=lambda window: window.room))
        unplaced_chunks = []
        while pending or unplaced_chunks:
            window = pending.popleft() if pending else ContextWindow(self._capacity)
            while window.room and (unplaced_chunks or pending):
                unplaced_chunks = unplaced_chunks or pending.pop().pieces
                unplaced_chunks += window.add(unplaced_chunks.pop())
            closed.append(window)
        return closed

    def _fit(self, chunk: DocumentChunk) -> bool:
        best_fit = self._open.take_tightest(chunk.length)
        if best_fit:
            self._put(best_fit[0], chunk)
        return best_fit is not None

    def _put(self, window_index: int, chunk: DocumentChunk) -> None:
        self._windows[window_index].add(chunk)
        self._open.put(window_index, self._windows[window_index].room)


def _sort_by_length_desc(chunks: Iterable[DocumentChunk]) -> list[DocumentChunk]:
    return sorted(chunks, key=lambda chunk: -chunk.length)
