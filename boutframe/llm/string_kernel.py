"""The gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002).

Two words are similar if they share character subsequences, which need not be contiguous. Each skipped character
applies a decay factor, so ``idxiot`` remains similar to ``idiot``. Word boundaries count as characters, and the
number of skipped characters is capped, which makes the cost linear in word length.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boutframe.llm.arrays import slice_by_size, concat_ranges, run_starts

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.8

_CHARACTERS_PER_BATCH = 8_000
_CODE_BITS, _SKIP_BITS = 44, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LandmarkIndex:
    """Inverted index of landmark words, keyed by subsequences that skip up to ``max_skipped`` characters."""

    def __init__(self, words: Sequence[str], max_skipped: int = MAX_SKIPPED):
        if not 0 <= max_skipped < 1 << _SKIP_BITS:
            raise ValueError(
                f"A subsequence can skip 0 to {(1 << _SKIP_BITS) - 1} characters."
            )
        self.words = list(words)
        self.max_skipped = max_skipped
        word_ids, hashes, weights = _compute_subsequence_features(
            self.words, max_skipped
        )
        order = np.argsort(hashes, kind="stable")
        self._word = word_ids[order]
        self._weight = weights[order]
        self._starts = run_starts(hashes[order])
        self._counts = np.diff(self._starts, append=len(order))
        self._codes = pa.array(hashes[order][self._starts])

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the normalised kernel matrix in row blocks, with one row per word and one column per landmark."""
        for batch_slice in slice_by_size(
            np.fromiter(map(len, words), np.int64) + 2, _CHARACTERS_PER_BATCH
        ):
            word_ids, hashes, weights = _compute_subsequence_features(
                words[batch_slice], self.max_skipped
            )
            hash_idx = pc.index_in(hashes, self._codes).fill_null(-1).to_numpy()
            word_ids = word_ids[hash_idx >= 0]
            weights = weights[hash_idx >= 0]
            hash_idx = hash_idx[hash_idx >= 0]
            counts = self._counts[hash_idx]
            postings = concat_ranges(self._starts[hash_idx], counts)
            flat_idx = (
                np.repeat(word_ids * len(self.words), counts) + self._word[postings]
            )
            shape = (batch_slice.stop - batch_slice.start, len(self.words))
            yield np.bincount(
                flat_idx,
                np.repeat(weights, counts) * self._weight[postings],
                np.prod(shape),
            ).reshape(shape)


def _compute_subsequence_features(
    words: Sequence[str], max_skipped: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised feature vectors as arrays of word indices, subsequence hashes and weights."""
    padded_text = "".join(f"^{word}$" for word in words) + " " * (
        SUBSEQUENCE_LENGTH + max_skipped
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    sizes = np.fromiter(map(len, words), np.int64) + 2
    word_id_bits = np.repeat(
        np.arange(len(words), dtype=np.uint64) << (_CODE_BITS + _SKIP_BITS), sizes
    )
    keys = []
    for skipped in range(max_skipped + 1):
        last_offset = SUBSEQUENCE_LENGTH - 1 + skipped
        starts = concat_ranges(
            np.cumsum(sizes) - sizes, np.maximum(sizes - last_offset, 0)
        )
        chars_by_offset = [
            code_points[starts + offset] for offset in range(last_offset + 1)
        ]
        for inner_offsets in combinations(
            range(1, last_offset), SUBSEQUENCE_LENGTH - 2
        ):
            hashes = np.uint64(0)
            for offset in (0, *inner_offsets, last_offset):
                hashes = (hashes + chars_by_offset[offset]) * _HASH_MULTIPLIER
            keys.append(
                word_id_bits[starts]
                | hashes >> (64 - _CODE_BITS) << _SKIP_BITS
                | skipped
            )
    keys = np.sort(np.concatenate(keys))
    feature_starts = run_starts(keys >> _SKIP_BITS)
    weights = np.add.reduceat(
        (DECAY ** np.arange(max_skipped + 1))[keys & (1 << _SKIP_BITS) - 1],
        feature_starts,
    )
    word_ids = (keys[feature_starts] >> (_CODE_BITS + _SKIP_BITS)).astype(np.int64)
    hashes = keys[feature_starts] >> _SKIP_BITS & (1 << _CODE_BITS) - 1
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
