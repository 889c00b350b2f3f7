"""A sorted set backed by an AVL tree."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class SortedSet:
    """A set of unique keys stored in a balanced tree. All operations take O(log n) time."""

    def __init__(self):
        self._root: _Node | None = None

    def add(self, key) -> None:
        """Insert ``key``, which must not already be in the set."""
        self._root = _insert(self._root, key)

    def remove(self, key) -> None:
        """Remove ``key``, which must be in the set."""
        self._root = _delete(self._root, key)

    def ceiling(self, key):
        """Return the smallest key greater than or equal to ``key``, or None if there is none."""
        node, result = self._root, None
        while node:
            node, result = (
                (node.right, result) if node.key < key else (node.left, node.key)
            )
        return result

    def largest(self):
        """Return the largest key, or None if the set is empty."""
        return _max_key(self._root) if self._root else None


def _max_key(node: _Node):
    return _max_key(node.right) if node.right else node.key


def _insert(node: _Node | None, key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if node.key < key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if node.left is None:
        return node.right
    predecessor = _max_key(node.left)
    return _rebalance(_delete(node.left, predecessor), predecessor, node.right)


def _rebalance(left: _Node | None, key, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by up to two, with a single or double rotation if needed."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
