"""Difference covers: small sets of residues whose differences give every residue of a period."""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.words import concat_ranges

# Above this period, the search for a minimal cover is slow and barely reduces the density.
MAX_PERIOD = 31


class DifferenceCover(NamedTuple):
    """Residues such that a common shift below ``period`` moves any two positions into the cover."""

    period: int
    residues: tuple[int, ...]

    @classmethod
    def smallest(cls, period: int) -> "DifferenceCover":
        # Every cover has two residues that differ by 1, so it can be shifted to contain 0 and 1.
        fixed = tuple(range(min(period, 2)))
        candidates = (
            fixed + extra
            for size in range(period)
            for extra in combinations(range(2, period), size)
        )
        return next(
            cls(period, residues)
            for residues in candidates
            if len({(high - low) % period for low in residues for high in residues})
            == period
        )

    @classmethod
    def for_window(cls, window: int) -> "DifferenceCover":
        """Return the sparsest cover with anchor length ``window - period + 1 >= window / 2``."""
        periods = range(1, min((window + 1) // 2, MAX_PERIOD) + 1)
        return min(
            map(cls.smallest, periods),
            key=lambda cover: len(cover.residues) / cover.period,
        )

    def positions_below(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(limit index, position)`` arrays of ascending cover positions below each limit."""
        full_periods, remainders = np.divmod(limits, self.period)
        counts = full_periods * len(self.residues) + np.searchsorted(
            self.residues, remainders
        )
        cover_positions = np.add.outer(
            np.arange(0, limits.max(), self.period), self.residues
        ).ravel()
        limit_indices = np.repeat(np.arange(len(limits)), counts)
        return (
            limit_indices,
            cover_positions[concat_ranges(np.zeros_like(counts), counts)],
        )
