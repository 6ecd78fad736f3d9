"""Find the maximal repeats in a set of suffixes using an enhanced suffix array.

Sorted suffixes that share a prefix form an interval, and these intervals nest into a tree. A single
stack-based scan of the longest common prefix (LCP) array traverses it bottom-up (Abouelhoda, Kurtz
and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004). An interval's prefix
cannot be extended to the right. It is a maximal repeat if it is also left-diverse, meaning that its
suffixes are not all preceded by the same byte. Its occurrences are then the whole interval, not just
two adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

# Sentinel left byte for a suffix at the start of a text, or for suffixes preceded by different bytes.
LEFT_DIVERSE = -1


class EnhancedSuffixArray:
    """Holds the suffix sort ``order``, and each suffix's ``left`` byte and ``lcp`` with the next."""

    def __init__(self, suffixes: Sequence[bytes], left_bytes: Sequence[int]):
        self.order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        self.left = [left_bytes[index] for index in self.order]
        self.lcp = [
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in pairwise(self.order)
        ]

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (length, start, end) per maximal repeat, whose occurrences are ``order[start:end]``."""
        # Open LCP intervals, outermost first, as [prefix length, start rank, left byte].
        stack = [[0, 0, LEFT_DIVERSE]]
        for rank, (left_byte, lcp) in enumerate(zip(self.left, [*self.lcp, 0])):
            start_rank = rank
            while stack[-1][0] > lcp:
                length, start_rank, interval_left_byte = stack.pop()
                left_byte = (
                    left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
                )
                if left_byte == LEFT_DIVERSE and length >= min_length:
                    yield length, start_rank, rank + 1
            if stack[-1][0] < lcp:
                stack.append([lcp, start_rank, left_byte])
            elif stack[-1][2] != left_byte:
                stack[-1][2] = LEFT_DIVERSE


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix of ``a`` and ``b``."""
    if b.startswith(a):
        return len(a)
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (difference.bit_length() + 7) // 8
