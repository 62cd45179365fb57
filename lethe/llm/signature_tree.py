"""Signature trees over sets of hashes, and the dual traversal that finds similar pairs.

A leaf is one set: a bitmap of its hashes and its size. An inner node holds the OR of its
children's bitmaps and the range of their sizes. Two nodes can hold a similar pair only if the
largest possible overlap reaches the least that their sizes ask for, so whole node pairs are
dropped by one comparison. Pairs already known to be connected are skipped: the result is the
connected groups, not every pair.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
FANOUT = 8
PAIRS_AT_ONCE = 1 << 15


class SetTree:
    """Sets (sorted hash arrays) with their true sizes.

    A set's ``size`` may exceed the number of hashes given: hashes that no other set has can be
    left out, as they never count for an overlap.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sets, self.sizes = sets, sizes.astype(np.int64)
        bits = np.zeros((len(sets), BITS // 8), np.uint8)
        for row, values in zip(bits, sets):
            places = (values & np.uint64(BITS - 1)).astype(np.int64)
            np.bitwise_or.at(row, places >> 3, (1 << (places & 7)).astype(np.uint8))
        bits = bits.view(np.uint64)
        # Hashes that share a bit with another of the same set: an overlap can exceed the
        # common bits by so many at most.
        hidden = np.array([len(s) for s in sets]) - np.bitwise_count(bits).sum(1).astype(np.int64)
        self.levels = [(bits, hidden, self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > 1:
            bits, hidden, low, high = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.maximum.reduceat(hidden, starts),
                                np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))


def _possible(x, y, i, j, percent: int) -> np.ndarray:
    """Which node pairs ``(i, j)`` of two levels may hold a similar pair."""
    keep = np.ones(len(i), bool)
    for start in range(0, len(i), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        a, b = i[part], j[part]
        common = np.bitwise_count(x[0][a] & y[0][b]).sum(1).astype(np.int64) + np.minimum(x[1][a], y[1][b])
        least = x[2][a] + y[2][b]
        keep[part] = ((100 + percent) * common >= percent * least) \
            & (100 * x[3][a] >= percent * y[2][b]) & (100 * y[3][b] >= percent * x[2][a])
    return keep


def _similar(tree: SetTree, i: int, other: SetTree, j: int, percent: int) -> bool:
    shared = len(np.intersect1d(tree.sets[i], other.sets[j], assume_unique=True))
    return 100 * shared >= percent * (tree.sizes[i] + other.sizes[j] - shared)


class Groups:
    """Union-find over positions; the root is the smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        root = i
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[i] != root:
            self.parent[i], i = root, self.parent[i]
        return root

    def union(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent


def _uniform(labels: np.ndarray) -> np.ndarray:
    """Labels of the parents: the common label of the children, or -1."""
    starts = np.arange(0, len(labels), FANOUT)
    low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
    return np.where(low == high, low, -1)


def connect(tree: SetTree, other: SetTree | None, percent: int) -> np.ndarray:
    """Component of every set of ``tree`` (and then of ``other``): the smallest position.

    With ``other``, only pairs between the two trees are looked at; without, pairs within one.
    Two sets are linked when ``100 * overlap >= percent * union``.
    """
    n, own = len(tree.sets), other is None
    other = tree if own else other
    shift = 0 if own else n
    groups = Groups(n if own else n + len(other.sets))
    # Compare with the first set before the traversal: a tight group is then one component.
    rest = np.arange(int(own), len(other.sets))
    near = rest[_possible(tree.levels[0], other.levels[0], np.zeros_like(rest), rest, percent)]
    for j in near.tolist():
        if _similar(tree, 0, other, j, percent):
            groups.union(0, shift + j)

    def labels(t: SetTree, offset: int) -> list[np.ndarray]:
        found = [groups.roots()[offset:offset + len(t.sets)]]
        while len(found) < len(t.levels):
            found.append(_uniform(found[-1]))
        return found

    left, right = labels(tree, 0), labels(other, shift)
    stack = [(len(tree.levels) - 1, len(other.levels) - 1, np.array([0]), np.array([0]))]
    while stack:
        a, b, i, j = stack.pop()
        if len(i) > PAIRS_AT_ONCE:
            half = len(i) // 2
            stack += [(a, b, i[half:], j[half:]), (a, b, i[:half], j[:half])]
            continue
        if own:
            i, j = i[i <= j], j[i <= j]
        joined = (left[a][i] == right[b][j]) & (left[a][i] >= 0)
        i, j = i[~joined], j[~joined]
        keep = _possible(tree.levels[a], other.levels[b], i, j, percent)
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        if a == b == 0:
            for x, y in zip(i.tolist(), j.tolist()):
                if not (own and x == y) and groups.find(x) != groups.find(shift + y) \
                        and _similar(tree, x, other, y, percent):
                    groups.union(x, shift + y)
            left, right = labels(tree, 0), labels(other, shift)
            continue
        # Own pairs go down on both sides at once, so that i <= j keeps its meaning.
        if a and (own or a >= b):
            i, j, a = *_children(i, j, len(tree.levels[a - 1][0])), a - 1
        if b and (own or b > a):
            j, i, b = *_children(j, i, len(other.levels[b - 1][0])), b - 1
        stack.append((a, b, i, j))
    return groups.roots()


def _children(i: np.ndarray, j: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    down = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    with_ = np.repeat(j, FANOUT)
    return down[down < count], with_[down < count]
