"""Best-fit-decreasing bin packing over a histogram of sizes."""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

# (remaining capacity, bin ID)
Bin = tuple[int, int]


class Placement(NamedTuple):
    """An assignment of `count` items of the same size, starting at index `first`, to one bin."""

    size: int
    first: int
    count: int
    bin: int


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int, max_bins: int | None = None
) -> Iterator[Placement]:
    """Assign each item to its best-fit bin, given (size, count) pairs in descending order of size.

    A bin remains the best fit for items of the same size until no more fit, so placing them in bulk is equivalent to
    placing them one at a time. If no bin fits, a new one is opened, or the least loaded is used once `max_bins` is hit.
    """
    bins, num_bins = BinTree(), 0
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            if best_fit := bins.take_tightest(size):
                free_space, bin_id = best_fit
            elif num_bins == max_bins:
                free_space, bin_id = bins.take_tightest(bins.most_room())
            else:
                free_space = capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            num_to_place = min(count - num_placed, max(free_space // size, 1))
            yield Placement(size, num_placed, num_to_place, bin_id)
            bins.add((free_space - num_to_place * size, bin_id))
            num_placed += num_to_place


@dataclass(slots=True)
class _Node:
    bin: Bin
    priority: float
    left: Self | None = None
    right: Self | None = None


class BinTree:
    """A treap (a binary search tree balanced by random priorities) of bins ordered by remaining capacity."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, new_bin: Bin) -> None:
        left, right = _split(self._root, new_bin)
        self._root = _merge_treaps(
            _merge_treaps(left, _Node(new_bin, self._random.random())), right
        )

    def take_tightest(self, size: int) -> Bin | None:
        """Pop the bin with the smallest remaining capacity of at least `size`, if any. Break ties by lowest bin ID."""
        left, right = _split(self._root, (size, 0))
        node = right
        while node and node.left:
            node = node.left
        if node:
            _, right = _split(right, (node.bin[0], node.bin[1] + 1))
        self._root = _merge_treaps(left, right)
        return node.bin if node else None

    def most_room(self) -> int:
        node = self._root
        while node.right:
            node = node.right
        return node.bin[0]


def _split(node: _Node | None, key: Bin) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.bin < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
