"""Shingle sets, bottom-k sketches, and one-to-many Jaccard similarity checks.

A set is a sorted array of distinct 64-bit hashes, and its sketch is the first ``k`` of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from dimweave.llm.hashing import mix64


@dataclass(frozen=True)
class SetOverlaps:
    """Overlaps between a pivot set and several other sets, concatenated into one flat array.

    For each value in that array, ``common`` flags whether it is in the pivot and ``pivot_below``
    counts the pivot values smaller than it.
    """

    pivot_size: int
    sizes: np.ndarray
    common: np.ndarray
    pivot_below: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """Start offset of each set in the flat array."""
        return np.cumsum(self.sizes) - self.sizes

    def per_set(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each set."""
        return np.add.reduceat(mask, self.starts, dtype=np.int64)


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate criteria, with exact and sketch-based checks.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. For a pair exactly at the threshold, the sketch check's
    false negative probability is below ``miss_chance``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("shingles need a word, and min_percent lies from 1 to 100")
        if not self.min_common:
            raise ValueError(
                "the sketch is too small for this similarity and chance of a miss"
            )

    @cached_property
    def min_common(self) -> int:
        """Minimum number of union sketch values near duplicates share, with high probability."""
        k, p = self.sketch_size, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of ``text``.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
        ``shingle_words`` words produces one shingle, and a text with no words produces none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1
        shingles = word_hashes[:n_shingles]
        for offset in range(1, width):
            shingles = mix64(shingles) + word_hashes[offset : offset + n_shingles]
        hashes = np.sort(mix64(shingles).view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sets_resemble(self, overlaps: SetOverlaps) -> np.ndarray:
        """Check the exact Jaccard similarity of complete sets against the threshold."""
        n_common = overlaps.per_set(overlaps.common)
        return 100 * n_common >= self.min_percent * (
            overlaps.pivot_size + overlaps.sizes - n_common
        )

    def sketches_resemble(self, overlaps: SetOverlaps) -> np.ndarray:
        """Estimate from sketches which sets may meet the similarity threshold.

        The ``k`` smallest values of two sketches are a uniform sample of the sets' union, and the
        fraction present in both estimates the similarity. Sketches with fewer than ``k`` values
        are complete sets, so a pair of them uses the exact check.
        """
        not_in_pivot = ~overlaps.common
        non_pivot_below = np.cumsum(not_in_pivot) - not_in_pivot
        non_pivot_below -= np.repeat(non_pivot_below[overlaps.starts], overlaps.sizes)
        in_union_sketch = overlaps.pivot_below + non_pivot_below < self.sketch_size
        is_candidate = (
            overlaps.per_set(overlaps.common & in_union_sketch) >= self.min_common
        )
        is_complete = np.maximum(overlaps.sizes, overlaps.pivot_size) < self.sketch_size
        return np.where(is_complete, self.sets_resemble(overlaps), is_candidate)
