"""SetSketch: a mergeable, locality-sensitive sketch for sets.

Based on Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021). Each element
generates exponentially spaced points, each hashed to a register. A register stores the truncated
logarithm of its minimum point. The sketch of a union is the element-wise maximum of the registers,
and the probability that two sets match in a register is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.arrays import mix64, parent_indices
from ledgerlens.llm.words import GOLDEN_RATIO, HASHES_AT_ONCE, Hashes

# With this base and rate, 16-bit registers cover cardinalities from 1 to 10^18.
_BASE, _RATE, _LARGEST = 1.001, 20.0, 2**16 - 1
_GRID = np.linspace(0, 1, 41)


@dataclass(frozen=True)
class SetSketch:
    """Sketch configuration with ``bands`` LSH bands of ``band_size`` registers each."""

    bands: int
    band_size: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "SetSketch":
        """Choose enough bands to stay within ``false_negative_rate`` at the Jaccard threshold."""
        # Use the largest band size (1 to 8) that keeps the per-band match probability >= 0.3.
        size = max([size for size in range(1, 9) if threshold**size >= 0.3], default=1)
        band_match_prob = min(threshold**size, 1 - false_negative_rate)
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob)),
            size,
        )

    @property
    def size(self) -> int:
        return self.bands * self.band_size

    def registers(self, sets: Hashes) -> np.ndarray:
        """Compute one row of registers per set, in batches. Empty sets get all zeros."""
        merged = np.zeros((len(sets.counts), self.size), np.uint16)
        for start in range(0, len(sets.values), HASHES_AT_ONCE):
            values = sets.values[start : start + HASHES_AT_ONCE]
            batch = Hashes(values, (sets.offsets - start).clip(0, len(values)))
            merged = merge_registers(merged, self._draw(batch))
        return merged

    def _draw(self, sets: Hashes) -> np.ndarray:
        """Compute the registers for one batch of sets.

        Sampling stops early for an element once its points are too large to lower any minimum, so
        nearly all elements of a large set need only one point.
        """
        minima = np.full((len(sets.counts), self.size), np.inf)
        elements = sets.values
        set_ids = parent_indices(sets.counts)
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            draw_ids = np.arange(
                n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64
            )[:, None]
            bits = mix64(elements + draw_ids * GOLDEN_RATIO)
            gaps = -np.log(((bits >> 20).view(np.int64) + 0.5) / 2**44)
            gaps[0] += last_points
            points = np.cumsum(gaps, axis=0) if len(draw_ids) > 1 else gaps
            register = (bits & (2**20 - 1)).view(np.int64) * self.size >> 20
            np.minimum.at(
                minima.ravel(), (set_ids * self.size + register).ravel(), points.ravel()
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1, active]
            n_drawn += len(draw_ids)
        levels = 1 - np.log(minima / (_RATE * self.size)) / math.log(_BASE)
        return np.floor(levels).clip(0, _LARGEST).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return LSH bucket keys for each sketch by hashing each band's index and registers."""
        by_band = registers.reshape(len(registers), self.bands, self.band_size)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for offset in range(self.band_size):
            keys = mix64(keys + by_band[:, :, offset])
        return keys.view(np.int64)


def merge_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the registers for the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood model for pairwise Jaccard similarity, given registers and set cardinalities."""

    def __init__(self, left: np.ndarray, right: np.ndarray, left_sizes, right_sizes):
        self._above = (left > right).sum(axis=-1)[:, None]
        self._below = (left < right).sum(axis=-1)[:, None]
        self._equal = right.shape[-1] - self._above - self._below
        self._left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
        #: Upper bound on the similarity, reached when one set is a subset of the other.
        self.ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, found by grid search to within 1/40."""
        return (
            self.ceiling
            * _GRID[self._log(self.ceiling[:, None] * _GRID).argmax(axis=1)]
        )

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects similarity >= ``threshold``."""
        estimate = self.estimate()
        constrained_estimate = np.minimum(np.maximum(estimate, threshold), self.ceiling)
        max_ll, constrained_ll = self._log(
            np.column_stack([estimate, constrained_estimate])
        ).T
        return (self.ceiling >= threshold - 1e-12) & (
            constrained_ll - max_ll >= math.log(false_negative_rate)
        )

    def _log(self, similarity: np.ndarray) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_above = _larger_register_probability(left - right * similarity)
        p_below = _larger_register_probability(right - left * similarity)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + self._equal * np.log1p(-p_above - p_below)
        )


def _larger_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the larger register.

    ``exclusive_fraction`` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (_BASE - 1) / _BASE
    ) / math.log(_BASE)
