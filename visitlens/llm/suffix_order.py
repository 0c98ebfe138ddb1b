"""Deep-shallow sorting of many groups of short strings at once.

The shallow phase is a multikey quicksort whose characters are eight bytes: all
groups are partitioned by one character after the other, and strings that are
alone in their part drop out. What still agrees at the shallow depth shares a
long prefix and goes to blind tries, which compare a new string with one other
string only and find its place from the branches that they keep.
"""

from __future__ import annotations

import numpy as np

CHARACTER = 8  # bytes compared at once in the shallow phase


class _Branch:
    """A place where strings part: the position of the first different byte, and what lies below each byte."""

    __slots__ = ("depth", "below")

    def __init__(self, depth: int, below: dict):
        self.depth = depth
        self.below = below


def _descend(node, text: bytes, depth: int):
    """The branch or leaf under ``node`` where strings that agree with ``text`` before ``depth`` hang, and its parent."""
    parent = None
    while isinstance(node, _Branch) and node.depth < depth:
        parent, node = node, node.below[text[node.depth]]
    return parent, node


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of equally long ``strings``, and how many bytes each shares with the one before it.

    Equal strings stay in the order in which they came; the first one shares 0 bytes with nothing.
    """
    size = len(strings[0])
    values = [int.from_bytes(s, "big") for s in strings]
    root = [0]  # a leaf: the numbers of equal strings
    for k in range(1, len(strings)):
        text, node = strings[k], root
        while isinstance(node, _Branch):  # blind: bytes between the branches are not looked at
            node = node.below.get(text[node.depth]) or next(iter(node.below.values()))
        shared = (8 * size - (values[node[0]] ^ values[k]).bit_length()) // 8
        if shared == size:
            node.append(k)
            continue
        parent, node = _descend(root, text, shared)
        if isinstance(node, _Branch) and node.depth == shared:
            node.below[text[shared]] = [k]
            continue
        other = node
        while isinstance(other, _Branch):
            other = next(iter(other.below.values()))
        branch = _Branch(shared, {strings[other[0]][shared]: node, text[shared]: [k]})
        if parent is None:
            root = branch
        else:
            parent.below[text[parent.depth]] = branch
    order, common, waiting = [], [], [(0, root)]
    while waiting:
        shared, node = waiting.pop()
        if isinstance(node, _Branch):
            first, *rest = sorted(node.below)
            waiting.extend((node.depth, node.below[byte]) for byte in reversed(rest))
            waiting.append((shared, node.below[first]))
        else:
            order += node
            common += [shared] + [size] * (len(node) - 1)
    return order, common


def deep_shallow_sort(strings: np.ndarray, groups: np.ndarray, shallow: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of ``strings`` within their ``groups``: their order, and the bytes each shares with the row before.

    ``strings`` is a matrix of bytes whose width divides by eight. The first
    row of a group shares 0 bytes with the one before it. The first
    ``shallow`` bytes are compared eight at a time, the rest in blind tries.
    """
    words = strings.view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    part = groups[order]
    common = np.full(len(order), -1, np.int64)  # -1: still together with the row before
    if len(order):
        common[np.append(True, part[1:] != part[:-1])] = 0
    for depth in range(shallow // CHARACTER):
        split = common >= 0
        number = np.cumsum(split) - 1
        together = np.flatnonzero(~split | np.append(~split[1:], False))
        if not len(together):
            return order, common
        rows = order[together]
        character, number = words[rows, depth], number[together]
        by = np.lexsort((character, number))
        order[together] = rows[by]
        character, number = character[by], number[by]
        new = np.append(False, (character[1:] != character[:-1]) & (number[1:] == number[:-1]))
        at = np.flatnonzero(new)
        different = (character[at] ^ character[at - 1]).astype(">u8").view(np.uint8).reshape(-1, CHARACTER)
        common[together[at]] = depth * CHARACTER + (different != 0).argmax(1)
    split = common >= 0
    starts = np.flatnonzero(split & np.append(~split[1:], False))
    ends = np.append(np.flatnonzero(split), len(order))
    ends = ends[np.searchsorted(ends, starts, "right")]
    for a, b in zip(starts.tolist(), ends.tolist()):
        rows = order[a:b]
        by, shared = blind_trie_order([strings[r].tobytes() for r in rows.tolist()])
        order[a:b] = rows[by]
        common[a + 1:b] = shared[1:]
    return order, common
