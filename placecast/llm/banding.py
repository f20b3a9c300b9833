"""Selection of MinHash LSH parameters: the number of bands and rows per band."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and recall between 0 and 1"
            )
        for rows_per_band in range(max_hashes, 0, -1):
            for num_bands in range(1, max_hashes // rows_per_band + 1):
                if cls(num_bands, rows_per_band).collision_chance(similarity) >= recall:
                    return cls(num_bands, rows_per_band)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {similarity:.3g}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)
