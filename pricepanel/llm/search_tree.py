"""An AVL tree with the insert and pop-ceiling operations needed for best-fit bin packing."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rotate_right(left: _Node, key: Any, right: _Node | None) -> _Node:
    return _make_node(left.left, left.key, _make_node(left.right, key, right))


def _rotate_left(left: _Node | None, key: Any, right: _Node) -> _Node:
    return _make_node(_make_node(left, key, right.left), right.key, right.right)


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left.left, left.key, left.right)
        return _rotate_right(left, key, right)
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right.left, right.key, right.right)
        return _rotate_left(left, key, right)
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, bound: Any) -> tuple[_Node | None, Any]:
    if node is None:
        return None, None
    if node.key < bound:
        right, ceiling = _pop_ceiling(node.right, bound)
        return _rebalance(node.left, node.key, right), ceiling
    left, ceiling = _pop_ceiling(node.left, bound)
    if ceiling is not None:
        return _rebalance(left, node.key, node.right), ceiling
    right, successor = _pop_ceiling(node.right, bound)
    return (left if successor is None else _rebalance(left, successor, right)), node.key


class SearchTree:
    """A balanced binary search tree with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, bound: Any) -> Any:
        """Remove and return the smallest key >= ``bound``, or return None if there is none."""
        self._root, ceiling = _pop_ceiling(self._root, bound)
        return ceiling
