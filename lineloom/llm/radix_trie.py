"""A compressed radix trie (Morrison's PATRICIA, 1968) for exact deduplication of byte strings."""

from collections.abc import Iterator
from typing import NamedTuple

NODE_OVERHEAD_BYTES = 512


class Entry(NamedTuple):
    """A byte string, the smallest identifier among its occurrences, and its occurrence count."""

    content: bytes
    owner: list[int]
    copies: int


class _Node:
    """A trie node, terminal if ``copies`` is nonzero. ``weight`` estimates its subtree's bytes."""

    __slots__ = ("label", "children", "owner", "copies", "weight")

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: list[int] | None = None
        self.copies = 0
        self.weight = weight


class RadixTrie:
    """A set of distinct byte strings and their owner ids. Common prefixes are stored once."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.distinct = 0

    @property
    def size_bytes(self) -> int:
        """Estimated memory usage of the trie, in bytes."""
        return self._root.weight

    def insert(self, entry: Entry) -> None:
        """Insert an entry. For duplicates, sum the counts and keep the smallest owner id."""
        node = self._terminal_of(entry.content)
        self.distinct += not node.copies
        node.owner = min(node.owner, entry.owner) if node.copies else entry.owner
        node.copies += entry.copies

    def entries(self) -> Iterator[Entry]:
        return _iter_subtree_entries(self._root, b"")

    def evict(self) -> tuple[bytes, Iterator[Entry]]:
        """Evict the largest subtree below the first branch. Requires at least two distinct strings.

        Returns a prefix that matches exactly the evicted strings, and their entries.
        """
        path = [self._root]
        while len(path[-1].children) == 1 and not path[-1].copies:
            path.extend(path[-1].children.values())
        children = path[-1].children
        subtree = children.pop(
            max(children, key=lambda first_byte: children[first_byte].weight)
        )
        for node in path:
            node.weight -= subtree.weight
        parent_prefix = b"".join(node.label for node in path)
        self.distinct -= sum(1 for _ in _iter_subtree_entries(subtree, parent_prefix))
        return parent_prefix + subtree.label[:1], _iter_subtree_entries(
            subtree, parent_prefix
        )

    def _terminal_of(self, content: bytes) -> _Node:
        path, depth = [self._root], 0
        while depth < len(content):
            children = path[-1].children
            first_byte = content[depth]
            if first_byte not in children:
                children[first_byte] = _Node(content[depth:])
                for node in [*path, children[first_byte]]:
                    node.weight += len(content) - depth + NODE_OVERHEAD_BYTES
            elif not content.startswith(children[first_byte].label, depth):
                children[first_byte] = _split_edge(children[first_byte], content, depth)
            path.append(children[first_byte])
            depth += len(path[-1].label)
        return path[-1]


def _split_edge(node: _Node, content: bytes, depth: int) -> _Node:
    """Split the edge into ``node`` where ``content`` ends or diverges, and return the new parent."""
    length = min(len(node.label), len(content) - depth)
    label_bits = int.from_bytes(node.label[:length])
    content_bits = int.from_bytes(content[depth : depth + length])
    prefix_length = length - ((label_bits ^ content_bits).bit_length() + 7) // 8
    parent = _Node(node.label[:prefix_length], node.weight)
    node.label, node.weight = node.label[prefix_length:], node.weight - prefix_length
    parent.children[node.label[0]] = node
    return parent


def _iter_subtree_entries(root: _Node, parent_prefix: bytes) -> Iterator[Entry]:
    stack = [(parent_prefix, root)]
    while stack:
        prefix, node = stack.pop()
        content = prefix + node.label
        if node.copies:
            yield Entry(content, node.owner, node.copies)
        stack.extend((content, child) for child in node.children.values())
