"""MinHash LSH: split signatures into bands so that similar sets are likely to share a band hash."""

import math
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.words import mix64


class Banding(NamedTuple):
    """LSH parameters: the number of ``bands`` and the number of MinHash ``rows`` per band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return band hashes, indexed by ``[set, band]``, for non-empty sets of 64-bit hashes.

        Hashes from different bands do not collide.
        """
        # The values are already random, so an odd multiplier acts as a random permutation.
        values = elements.astype(np.uint32)
        multipliers = (
            mix64(np.arange(self.bands * self.rows, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(values)
        signatures = np.column_stack(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), offsets[:-1]
                )
                for multiplier in multipliers
            ]
        )
        band_hashes = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in np.hsplit(signatures, self.rows):
            band_hashes = mix64(band_hashes ^ row)
        return band_hashes.view(np.int64)
