"""Find similar sets by comparing a tree of token bitmaps with itself or with another tree."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cleanmart.llm import arrays


@dataclass
class Node:
    """A group of sets, summarized by the bitwise OR of their bitmaps and their size range.

    ``most_bits`` is the highest bit count of any single set, and ``member`` is a representative
    set. ``united`` is true when all sets are known to be in the same connected component.
    """

    bitmap: int
    smallest: int
    largest: int
    most_bits: int
    member: int
    count: int = 1
    children: tuple = ()
    united: bool = True


def build_leaves(
    tokens: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> list[Node]:
    """Build a leaf for each set of token ids with enough shared tokens to reach the threshold.

    Every token that appears in two or more sets gets its own bit, so intersecting two leaf bitmaps
    gives their exact overlap. Frequent tokens get the low bits, which keeps most bitmaps short.
    """
    frequency = np.bincount(tokens)
    shared_tokens = np.flatnonzero(frequency > 1)
    token_to_bit = np.full(len(frequency), -1)
    token_to_bit[shared_tokens[np.argsort(-frequency[shared_tokens])]] = np.arange(
        len(shared_tokens)
    )
    bits = token_to_bit[tokens]
    sizes = np.diff(bounds)
    num_shared = arrays.run_sums(bits >= 0, bounds)
    is_candidate = (sizes > 0) & (
        num_shared * threshold.denominator >= sizes * threshold.numerator
    )
    leaves = []
    for member in np.flatnonzero(is_candidate).tolist():
        member_bits = bits[bounds[member] : bounds[member + 1]]
        flags = np.zeros(member_bits.max() + 1, bool)
        flags[member_bits[member_bits >= 0]] = True
        bitmap = int.from_bytes(np.packbits(flags, bitorder="little"), "little")
        leaves.append(
            Node(
                bitmap,
                len(member_bits),
                len(member_bits),
                int(num_shared[member]),
                member,
            )
        )
    return leaves


def _merge_nodes(left: Node, right: Node) -> Node:
    return Node(
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.most_bits, right.most_bits),
        left.member,
        left.count + right.count,
        (left, right),
        united=False,
    )


def build_tree(nodes: list[Node]) -> Node:
    """Build a binary tree bottom-up by pairing leaves of similar size, and return the root."""
    nodes = sorted(nodes, key=lambda leaf: (leaf.smallest, leaf.bitmap))
    while len(nodes) > 1:
        unpaired = nodes[-1:] if len(nodes) % 2 else []
        nodes = [*map(_merge_nodes, nodes[::2], nodes[1::2]), *unpaired]
    return nodes[0]


class Traversal:
    """Traverse pairs of nodes, pruning pairs whose sets cannot reach the similarity threshold.

    With ``spanning``, pairs already connected by earlier edges are also skipped. The result is then
    a spanning forest, which takes about one comparison per member for a group of near-duplicates.
    """

    def __init__(self, threshold: Fraction, spanning: bool):
        self.numerator, self.denominator = threshold.as_integer_ratio()
        self.spanning = spanning
        self.comparisons = 0
        self._parents: dict[int, int] = {}

    def _root(self, member: int) -> int:
        while (parent := self._parents.get(member, member)) != member:
            self._parents[member] = self._parents.get(parent, parent)
            member = parent
        return member

    def _connected(self, a: Node, b: Node) -> bool:
        return a.united and b.united and self._root(a.member) == self._root(b.member)

    def _may_link(self, a: Node, b: Node, overlap: int) -> bool:
        min_union_size = max(a.smallest + b.smallest - overlap, a.smallest, b.smallest)
        return overlap * self.denominator >= min_union_size * self.numerator

    def within(self, node: Node) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs within a node as (member, member, Jaccard similarity)."""
        if node.children:
            for child in node.children:
                yield from self.within(child)
            yield from self.between(*node.children)
            node.united = self._connected(*node.children)

    def between(self, a: Node, b: Node) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs with one set from each node."""
        if not self._may_link(a, b, min(a.largest, b.largest)) or self._connected(a, b):
            return
        self.comparisons += 1
        overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_bits, b.most_bits)
        if not self._may_link(a, b, overlap):
            return
        if a.count < b.count:
            a, b = b, a
        if a.children:
            for child in a.children:
                yield from self.between(child, b)
            a.united = self._connected(*a.children)
            return
        if self.spanning:
            self._parents[self._root(a.member)] = self._root(b.member)
        yield a.member, b.member, overlap / (a.smallest + b.smallest - overlap)
