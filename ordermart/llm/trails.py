"""Prefix-sharing edit histories for a shortest-path search that breaks ties by lexicographically smallest history.

Copying the history at every step would take quadratic time and memory, so a `Trail` is a persistent linked list in
which each node points to its parent. Two trails are compared at their first mismatch, which is found in a logarithmic
number of jumps using binary lifting over rolling prefix hashes.
"""

from collections.abc import Hashable
from typing import NamedTuple

MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Trail:
    """An immutable sequence of comparable symbols. `ancestors[level]` is the prefix that is 2**level shorter."""

    __slots__ = ("letter", "length", "digest", "ancestors")

    def __init__(self, parent: "Trail | None" = None, symbol: Hashable = None):
        self.letter = symbol
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * _BASE + hash(symbol)) % MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def letters(self) -> list:
        symbols, node = [], self
        while node.length:
            symbols.append(node.letter)
            node = node.ancestors[0]
        return symbols[::-1]

    def prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: "Trail") -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left._reads_as(right):
            return self.length < other.length
        # Jump back while the prefixes still differ. This stops one symbol past the longest common prefix.
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors) and not left.ancestors[level]._reads_as(
                right.ancestors[level]
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        return left.letter < right.letter

    def _reads_as(self, other: "Trail") -> bool:
        """Return whether two trails of the same length are equal.

        Hashes can collide, so symbols are also compared back to the nearest common ancestor.
        """
        node = self
        while node is not other and node.length:
            if node.digest != other.digest or node.letter != other.letter:
                return False
            node = node.ancestors[0]
            other = other.ancestors[0]
        return True


class SearchPath(NamedTuple):
    """A path to a search state. Paths are ordered by cost, with ties broken by trail."""

    cost: int
    trail: Trail


def relax_state(
    best_paths: dict[int, SearchPath],
    state: int,
    path: SearchPath,
    symbol: Hashable,
    price: int,
) -> None:
    """Extend `path` by one step costing `price`, and store it if it improves on the best known path to `state`."""
    current = best_paths.get(state)
    if current is None or path.cost + price <= current.cost:
        candidate = SearchPath(path.cost + price, Trail(path.trail, symbol))
        if current is None or candidate < current:
            best_paths[state] = candidate
