"""An immutable AVL tree of distinct keys. `None` is the empty tree."""

from collections import namedtuple

Node = namedtuple("Node", "left key right height")


def insert(tree: Node | None, key: tuple) -> Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def pop_at_least(
    tree: Node | None, lower_bound: tuple
) -> tuple[tuple | None, Node | None]:
    """Return the smallest key >= `lower_bound` (None if there is no such key) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        found, right = pop_at_least(tree.right, lower_bound)
        return (
            (None, tree)
            if found is None
            else (found, _rebalance(tree.left, tree.key, right))
        )
    found, left = pop_at_least(tree.left, lower_bound)
    if found is not None:
        return found, _rebalance(left, tree.key, tree.right)
    successor, right = pop_at_least(tree.right, lower_bound)
    return tree.key, (
        tree.left if successor is None else _rebalance(tree.left, successor, right)
    )


def max_key(tree: Node) -> tuple:
    return max_key(tree.right) if tree.right else tree.key


def height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key: tuple, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(height(left), height(right)))


def _rebalance(left: Node | None, key: tuple, right: Node | None) -> Node:
    balance_factor = height(left) - height(right)
    if balance_factor > 1:
        outer, inner = left.left, left.right
        if height(outer) >= height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner, outer = right.left, right.right
        if height(outer) >= height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)
