"""Set similarity join over a bounded number of sets, using signature trees.

A set's signature is a bitmap of its tokens. Each tree node stores the bitwise OR of its
descendants' signatures and the range of their set sizes. Two trees are traversed together, and a
node pair is pruned as soon as its overlap upper bound is too low to reach the threshold. Tokens
can collide on the same bit, so candidate pairs that reach the leaves are verified exactly.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 4

# Bitmaps use one bit per distinct token, capped at this many bits per token of an average set.
BITS_PER_TOKEN = 32

# Node pairs are tested in blocks whose bitmaps total about this many 64-bit words.
BLOCK_WORDS = 2**17


class _Level(NamedTuple):
    """One tree level. The children of node i start at index i * `FANOUT` in the level below."""

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maximums over the node's sets: tokens shared with any other set, and tokens lost to collisions.
    offered: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.smallest), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


class _Tree(NamedTuple):
    members: np.ndarray
    levels: list[_Level]

    def common_labels(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return the label shared by all sets under each node, or -1 if their labels differ."""
        leaf_labels = labels[self.members]
        starts = np.arange(0, len(self.members), FANOUT**height)
        min_labels = np.minimum.reduceat(leaf_labels, starts)
        return np.where(
            min_labels == np.maximum.reduceat(leaf_labels, starts), min_labels, -1
        )


class SignatureJoin:
    """Find pairs of the given sets whose Jaccard similarity is at least ``threshold``.

    Set ``i`` has ``sizes[i]`` tokens, of which ``tokens[offsets[i]:offsets[i + 1]]`` may be shared
    with other sets. Pass the same array of set indices as ``left`` and ``right`` to perform a
    self-join.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._tokens = tokens
        self._offsets = offsets
        self._sizes = sizes
        self._least = threshold.numerator
        self._whole = threshold.denominator
        self._leaves = self._signatures()

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each pair of similar sets with its intersection size."""
        for left_id, right_id in self.candidates(left, right):
            if overlap := self._shared_if_similar(left_id, right_id):
                yield left_id, right_id, overlap

    def merged_labels(
        self, labels: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Give sets connected by similarity or a shared label the highest label in their component.

        Nodes that are already connected are skipped, so n near-duplicates take about n comparisons.
        Labels must be non-negative.
        """
        labels = labels.copy()
        for left_id, right_id in self.candidates(left, right, labels):
            if labels[left_id] != labels[right_id] and self._shared_if_similar(
                left_id, right_id
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels[labels == min_label] = max_label
        return labels

    def candidates(
        self, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the pairs that remain after pruning. ``labels`` may be mutated between yields."""
        if not len(left) or not len(right):
            return
        root_height = 0
        while FANOUT**root_height < max(len(left), len(right)):
            root_height += 1
        left_tree = self._tree(left, root_height)
        right_tree = left_tree if left is right else self._tree(right, root_height)
        block_size = max(BLOCK_WORDS // self._leaves.bitmap.shape[1], 1)
        stack = [(root_height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, a, b = stack.pop()
            mask = (
                (a < b + (height > 0))
                if left_tree is right_tree
                else np.ones(len(a), dtype=bool)
            )
            if labels is not None:
                left_labels = left_tree.common_labels(labels, height)[a]
                mask &= (left_labels < 0) | (
                    left_labels != right_tree.common_labels(labels, height)[b]
                )
            a, b = a[mask], b[mask]
            a, b = self._promising(
                left_tree.levels[height], a, right_tree.levels[height], b
            )
            if height == 0:
                yield from zip(
                    left_tree.members[a].tolist(), right_tree.members[b].tolist()
                )
                continue
            a, b = _child_pairs(
                a, left_tree.levels[height - 1], b, right_tree.levels[height - 1]
            )
            for start in range(0, len(a), block_size):
                stack.append(
                    (
                        height - 1,
                        a[start : start + block_size],
                        b[start : start + block_size],
                    )
                )

    def _promising(
        self, level_a: _Level, a: np.ndarray, level_b: _Level, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs that pass the size and bitmap filters."""
        min_scaled_overlap = self._least * (level_a.smallest[a] + level_b.smallest[b])
        scale = self._least + self._whole
        mask = (
            (level_a.largest[a] * self._whole >= level_b.smallest[b] * self._least)
            & (level_b.largest[b] * self._whole >= level_a.smallest[a] * self._least)
            & (
                np.minimum(level_a.offered[a], level_b.offered[b]) * scale
                >= min_scaled_overlap
            )
        )
        a = a[mask]
        b = b[mask]
        min_scaled_overlap = min_scaled_overlap[mask]
        common_bits = np.bitwise_count(level_a.bitmap[a] & level_b.bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        mask = (
            common_bits + np.minimum(level_a.hidden[a], level_b.hidden[b])
        ) * scale >= min_scaled_overlap
        return a[mask], b[mask]

    def _signatures(self) -> _Level:
        """Build the leaf signatures, excluding tokens that occur in only one set."""
        num_sets = len(self._sizes)
        _, codes, frequencies = np.unique(
            self._tokens, return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[codes]
        set_ids = np.repeat(np.arange(num_sets), np.diff(self._offsets))[is_shared]
        ranks = np.cumsum(frequencies > 1)[codes[is_shared]]
        target_bits = min(ranks.max(initial=0), BITS_PER_TOKEN * len(ranks) // num_sets)
        bits = np.zeros((num_sets, 64 * (target_bits // 64 + 1)), dtype=bool)
        bits[set_ids, ranks % bits.shape[1]] = True
        shared_counts = np.bincount(set_ids, minlength=num_sets)
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        return _Level(
            bitmap,
            self._sizes,
            self._sizes,
            shared_counts,
            shared_counts - bits.sum(axis=1),
        )

    def _tree(self, members: np.ndarray, root_height: int) -> _Tree:
        members = members[
            np.lexsort((self._leaves.offered[members], self._sizes[members]))
        ]
        levels = [_Level(*(field[members] for field in self._leaves))]
        for _ in range(root_height):
            levels.append(levels[-1].parents())
        return _Tree(members, levels)

    def _shared_if_similar(self, left_id: int, right_id: int) -> int:
        left_tokens, right_tokens = (
            self._tokens[slice(*self._offsets[i : i + 2])] for i in (left_id, right_id)
        )
        overlap = len(np.intersect1d(left_tokens, right_tokens, assume_unique=True))
        union_size = self._sizes[left_id] + self._sizes[right_id] - overlap
        return overlap if overlap * self._whole >= union_size * self._least else 0


def _child_pairs(
    a: np.ndarray, child_level_a: _Level, b: np.ndarray, child_level_b: _Level
) -> tuple[np.ndarray, np.ndarray]:
    offsets_a, offsets_b = np.divmod(np.arange(FANOUT**2), FANOUT)
    a = (a[:, None] * FANOUT + offsets_a).ravel()
    b = (b[:, None] * FANOUT + offsets_b).ravel()
    in_bounds = (a < len(child_level_a.smallest)) & (b < len(child_level_b.smallest))
    return a[in_bounds], b[in_bounds]
