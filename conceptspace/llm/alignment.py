"""Bit-parallel overlap measures for term sequences: longest common subsequence and shared n-grams."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


class AlignmentPattern:
    """A term sequence preprocessed into position bitmasks for comparison with many others."""

    def __init__(self, terms: Sequence[Hashable]):
        self.length = len(terms)
        position_masks = defaultdict(int)
        for position, term in enumerate(terms):
            position_masks[term] |= 1 << position
        self._places = dict(position_masks)

    def common_subsequence(self, other: Sequence[Hashable]) -> int:
        """Return the length of the longest common subsequence with ``other``.

        Each row of the dynamic programming table is packed into one integer, where a zero bit marks
        a position at which the row's value increases (Crochemore et al. 2001).
        """
        row = full_mask = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, other)):
            matched = row & position_mask
            row = ((row + matched) | (row - matched)) & full_mask
        return self.length - row.bit_count()

    def shares_run(self, other: Sequence[Hashable], ngram_size: int) -> bool:
        """Return whether this sequence and ``other`` share an n-gram of ``ngram_size`` terms."""
        end_masks = [self._places.get(term, 0) for term in other]
        for _ in range(ngram_size - 1):
            if not any(end_masks):
                return False
            end_masks = [
                previous << 1 & current
                for previous, current in zip(end_masks, end_masks[1:])
            ]
        return any(end_masks)
