"""Enhanced suffix array and maximal repeat search for a single shard (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SEPARATOR = 0xFF  # never occurs in valid UTF-8
_LEFT_DIVERSE = _SEPARATOR
_MAX_COMPARED_BYTES = 4096


@dataclass(slots=True)
class LcpInterval:
    """An LCP interval tree node: the suffixes with ranks in ``[low, high)`` that share a prefix of ``length`` bytes."""

    length: int
    low: int
    high: int
    byte_before: int
    child_firsts: list[int]
    """The smallest text position in each child, which is either an interval or a single suffix."""


class EnhancedSuffixArray:
    """Suffix array over multiple texts, with the longest common prefix (LCP) length of each suffix and its predecessor."""

    def __init__(self, texts: Sequence[bytes]):
        sizes = np.array([len(text) + 1 for text in texts])
        self.starts = np.cumsum(sizes) - sizes
        self.data = np.frombuffer(bytes([_SEPARATOR]).join([*texts, b""]), np.uint8)
        self.suffixes = _sort_suffixes(self.data)
        text_ends = np.repeat((self.starts + sizes - 1).astype(np.int32), sizes)
        lcp = (
            np.minimum(_compute_lcp_ends(self.data, self.suffixes), text_ends)[
                self.suffixes
            ]
            - self.suffixes
        )
        self.shared = np.append(lcp, np.int32(0))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to a text index and an offset within that text."""
        text_idx = np.searchsorted(self.starts, positions, "right") - 1
        return text_idx, positions - self.starts[text_idx]

    def maximal_repeats(self, min_length: int) -> Iterator[LcpInterval]:
        """Yield maximal repeats using a stack-based, bottom-up traversal of the LCP interval tree.

        Every interval is right-maximal. It is also left-maximal if its suffixes have different preceding bytes,
        or if any of them is at the start of a text.
        """
        lcp = np.where(self.shared >= min_length, self.shared, 0)
        prev_bytes = self.data[self.suffixes - 1]
        # Prune a whole subtree if all suffixes under its root have the same preceding byte.
        subtree_ids = np.cumsum(lcp[:-1] == 0, dtype=np.int32)
        is_left_diverse = np.zeros(subtree_ids[-1] + 1, bool)
        is_left_diverse[
            subtree_ids[1:][
                (lcp[1:-1] > 0)
                & (
                    (prev_bytes[1:] != prev_bytes[:-1])
                    | (prev_bytes[1:] == _LEFT_DIVERSE)
                )
            ]
        ] = True
        ranks = np.flatnonzero(is_left_diverse[subtree_ids])

        stack: list[LcpInterval] = []
        columns = ranks, self.suffixes[ranks], prev_bytes[ranks], lcp[ranks + 1]
        for rank, first_pos, byte_before, next_lcp in zip(
            *map(memoryview, columns), strict=True
        ):
            low = rank
            while stack and stack[-1].length >= next_lcp:
                parent = stack[-1]
                parent.high = rank + 1
                parent.child_firsts.append(first_pos)
                if parent.byte_before != byte_before:
                    parent.byte_before = _LEFT_DIVERSE
                if parent.length == next_lcp:
                    break
                stack.pop()
                if parent.byte_before == _LEFT_DIVERSE:
                    yield parent
                low = parent.low
                first_pos = min(parent.child_firsts)
                byte_before = parent.byte_before
            else:
                if next_lcp:
                    stack.append(
                        LcpInterval(next_lcp, low, rank + 1, byte_before, [first_pos])
                    )


def sliding_uint64_view(data: np.ndarray, order: str = "<") -> np.ndarray:
    """Return a view of every 8-byte sliding window as a uint64 in the given byte order."""
    return np.ndarray(len(data) - 7, f"{order}u8", data, strides=1)


def _sort_suffixes(data: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the suffixes that are still tied in each pass."""
    size, depth = len(data), 8
    suffixes = np.arange(size, dtype=np.int32)
    tied = np.arange(size, dtype=np.int32)
    rank = np.zeros(size + 1, np.int32)
    keys = sliding_uint64_view(np.pad(data, (0, 7)), ">").astype(np.uint64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied + 1, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            rank[suffixes[tied]].astype(np.int64) << 32
            | rank[np.minimum(suffixes[tied] + depth, size)]
        )
        depth *= 2
    return suffixes


def _compute_lcp_ends(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, where its suffix first differs from its predecessor in the suffix array.

    If both suffixes have the same preceding byte, the result equals that of the previous position, so only the
    irreducible LCP values need a comparison (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    prev_bytes = data[suffixes - 1]
    ranks = 1 + np.flatnonzero(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _SEPARATOR)
    )
    curr_pos = suffixes[ranks]
    pred_pos = suffixes[ranks - 1]
    # Pad each side with a different sentinel so that every comparison terminates.
    curr_bytes, pred_bytes = (
        np.pad(data, (0, _MAX_COMPARED_BYTES), constant_values=fill)
        for fill in (0xFE, 0xFD)
    )
    ends = np.arange(len(data), dtype=np.int32)
    depth = 0
    while len(curr_pos):
        step = min(_MAX_COMPARED_BYTES, max(8, len(data) // len(curr_pos)))
        curr_windows = sliding_window_view(curr_bytes, step)
        pred_windows = sliding_window_view(pred_bytes, step)
        mismatches = curr_windows[curr_pos + depth] != pred_windows[pred_pos + depth]
        ends[curr_pos] = curr_pos + depth + mismatches.argmax(axis=1)
        still_matching = ~mismatches.any(axis=1)
        curr_pos = curr_pos[still_matching]
        pred_pos = pred_pos[still_matching]
        depth = depth + step
    return np.maximum.accumulate(ends)
