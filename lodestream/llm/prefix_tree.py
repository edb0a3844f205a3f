"""A prefix tree of ordered sets that finds the linked ones without comparing every pair."""

from __future__ import annotations

import numpy as np


class Groups:
    """Union-find over the numbers 0..size-1."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def union(self, a: int, b: int) -> None:
        self.parent[self.find(a)] = self.find(b)


class Node:
    """A stretch of elements, what follows it, and bounds of all sets below."""

    __slots__ = ("children", "ends", "least", "left", "member", "mixed", "most", "part")

    def __init__(self, part: np.ndarray) -> None:
        self.part = part
        self.children: dict[int, Node] = {}
        self.ends: list[int] = []
        self.least, self.most, self.left = 1 << 60, 0, 0
        self.member, self.mixed = -1, False


class PrefixTree:
    """Sets as ordered lists of elements; ``sizes`` are their full sizes.

    Elements that only one set has may be left out of the lists. Linked are sets whose
    overlap is at least ``percent`` per cent of their union.
    """

    def __init__(self, sets: list[np.ndarray], sizes: list[int], elements: int, percent: int) -> None:
        self.sets, self.sizes, self.percent = sets, sizes, percent
        self.groups = Groups(len(sets))
        self.root = Node(np.zeros(0, dtype=np.int64))
        self._held = np.zeros(elements, dtype=bool)

    def insert(self, number: int) -> None:
        rest, size, node = self.sets[number], self.sizes[number], self.root
        while True:
            self._note(node, number, size, len(rest))
            if not len(rest):
                node.ends.append(number)
                return
            child = node.children.get(int(rest[0]))
            if child is None:
                child = node.children[int(rest[0])] = Node(rest)
                self._note(child, number, size, 0)
                child.ends.append(number)
                return
            common = min(len(rest), len(child.part))
            differs = np.flatnonzero(rest[:common] != child.part[:common])
            common = int(differs[0]) if len(differs) else common
            if common < len(child.part):
                upper = Node(child.part[:common])
                upper.least, upper.most = child.least, child.most
                upper.left = child.left + len(child.part) - common
                upper.member, upper.mixed = child.member, child.mixed
                child.part = child.part[common:]
                upper.children[int(child.part[0])] = child
                node.children[int(rest[0])] = child = upper
            node, rest = child, rest[common:]

    def _note(self, node: Node, number: int, size: int, left: int) -> None:
        node.least, node.most, node.left = min(node.least, size), max(node.most, size), max(node.left, left)
        if node.member < 0:
            node.member = number
        elif not node.mixed and self.groups.find(node.member) != self.groups.find(number):
            node.mixed = True

    def link(self, number: int) -> list[int]:
        """Join ``number`` with every group in the tree that has a set linked to it; returns
        one linked set of each. Subtrees that are too short, too long or already joined are
        left out."""
        elements, size, percent = self.sets[number], self.sizes[number], self.percent
        held, find, found = self._held, self.groups.find, []
        held[elements] = True
        stack = [(self.root, 0, len(elements))]
        while stack:
            node, overlap, open_ = stack.pop()
            if node.member < 0 or (not node.mixed and find(node.member) == find(number)):
                continue
            hits = int(np.count_nonzero(held[node.part]))
            overlap, open_ = overlap + hits, open_ - hits
            if ((100 + percent) * (overlap + min(open_, node.left)) < percent * (size + node.least)
                    or 100 * node.most < percent * size or 100 * size < percent * node.least):
                continue
            for other in node.ends:
                if ((100 + percent) * overlap >= percent * (size + self.sizes[other])
                        and find(other) != find(number)):
                    self.groups.union(other, number)
                    found.append(other)
            stack += [(child, overlap, open_) for child in node.children.values()]
        held[elements] = False
        return found


def linked_sets(sets: list[np.ndarray], percent: int, first_part: int | None = None) -> list[tuple[int, int]]:
    """Links that join all linked sets into their groups, at most one fewer than there are sets.

    With ``first_part`` only links between the sets before that position and those after it.
    """
    elements, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # The most frequent elements come first, so near copies share long paths.
    rank = np.empty(len(elements), dtype=np.int64)
    rank[np.lexsort((elements, -counts))] = np.arange(len(elements))
    shared = int((counts > 1).sum())
    ranks = rank[places]
    ends = np.cumsum([len(s) for s in sets])
    lists = []
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        own = np.sort(ranks[start:end])
        lists.append(own[:np.searchsorted(own, shared)])
    tree = PrefixTree(lists, [len(s) for s in sets], max(shared, 1), percent)
    links = []
    for number in range(len(sets)):
        if first_part is None or number >= first_part:
            links += [(number, other) for other in tree.link(number)]
        if first_part is None or number < first_part:
            tree.insert(number)
    return links
