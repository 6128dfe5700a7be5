"""Constant-time longest common extension (LCE) queries using a suffix tree.

The longest common prefix (LCP) length of two suffixes is the string depth of their leaves' lowest
common ancestor. The tree is built in linear time (Ukkonen, "On-line construction of suffix trees",
1995), and that ancestor is the shallowest node that an Euler tour visits between the two leaves
(Bender and Farach-Colton, "The LCA problem revisited", 2000).
"""

import numpy as np

_TERMINATOR = -1
_ROOT = 0


def _build_ukkonen_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Return each internal node's children (by first symbol) and depth. Suffix i is leaf ~i."""
    children = [{}]
    depths = [0]
    suffix_links = [_ROOT]
    # Start offset of a suffix under each internal node, used to read the node's edge label.
    starts = [0]
    node, suffix = _ROOT, 0
    for end, symbol in enumerate(symbols):
        unlinked_node = None
        while suffix <= end:
            length = end - suffix
            edge = symbols[suffix + depths[node]]
            parent, child = node, children[node].get(edge)
            if child is not None:
                if child > 0 and depths[child] <= length:
                    node = child
                    continue
                start = starts[child] if child > 0 else ~child
                if symbols[start + length] == symbol:
                    break
                parent = children[node][edge] = len(children)
                children.append({symbols[start + length]: child})
                depths.append(length)
                starts.append(start)
                suffix_links.append(_ROOT)
            children[parent][symbol] = ~suffix
            if unlinked_node:
                suffix_links[unlinked_node] = parent
            unlinked_node = None if parent == node else parent
            node, suffix = suffix_links[node], suffix + 1
        if unlinked_node:
            suffix_links[unlinked_node] = node
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int]
) -> tuple[list[int], np.ndarray]:
    """Return the suffix array and LCP array (minimum tour depth from each leaf to the next)."""
    tour_depths = []
    suffix_array = []
    leaf_positions = []
    stack = [(0, iter(sorted(children[_ROOT].items())))]
    while stack:
        depth, unvisited = stack[-1]
        tour_depths.append(depth)
        for _, child in unvisited:
            if child > 0:
                stack.append((depths[child], iter(sorted(children[child].items()))))
                break
            suffix_array.append(~child)
            leaf_positions.append(len(tour_depths))
            tour_depths.append(depth)
        else:
            stack.pop()
    return suffix_array, np.minimum.reduceat(tour_depths, leaf_positions)


class SuffixTree:
    """Suffix tree over non-negative symbols.

    ``ranks`` holds the lexicographic rank of every suffix, including the empty one.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array, lcp = _euler_tour(
            *_build_ukkonen_tree([*symbols.tolist(), _TERMINATOR])
        )
        self.ranks = np.empty(len(suffix_array), np.int32)
        self.ranks[suffix_array] = np.arange(len(suffix_array))
        # Sparse table: row k holds the minimum of every window of 2**k LCP values.
        self._minima = np.tile(lcp.astype(np.int32), (len(lcp).bit_length(), 1))
        for level in range(1, len(self._minima)):
            prev_row = self._minima[level - 1]
            step = 2 ** (level - 1)
            np.minimum(
                prev_row[:-step], prev_row[step:], out=self._minima[level, :-step]
            )

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        low = np.minimum(self.ranks[left], self.ranks[right])
        high = np.maximum(self.ranks[left], self.ranks[right])
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
