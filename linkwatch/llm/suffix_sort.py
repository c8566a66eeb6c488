"""Deep-shallow sorting of fixed-depth suffixes.

The shallow phase is a multikey quicksort whose characters are eight bytes wide:
suffixes are ordered by one character, and only groups that tie go on to the
next. Suffixes that still tie at the shallow depth share a long prefix; each such
group is ordered by a blind trie, which stores only the bit positions where its
members branch and so compares every suffix with one other.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 24


def _characters(raw: np.ndarray, starts: np.ndarray, at: int, depth: int) -> np.ndarray:
    """Bytes ``at .. at+8`` of each suffix as one big-endian number, zero beyond ``depth``."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(8):
        out <<= np.uint64(8)
        if at + k < depth:
            out |= raw[starts + at + k].astype(np.uint64)
    return out


class BlindTrie:
    """Orders strings of one length, given as integers; equal strings share a leaf."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.root: list | None = None

    def insert(self, key: int, item: int) -> None:
        # A leaf is [-1, key, items]; an inner node is [bit, left, right], bits counted from the lowest.
        if self.root is None:
            self.root = [-1, key, [item]]
            return
        node = self.root
        while node[0] >= 0:
            node = node[1 + (key >> node[0] & 1)]
        if node[1] == key:
            node[2].append(item)
            return
        branch = (node[1] ^ key).bit_length() - 1
        node = self.root
        while node[0] > branch:
            node = node[1 + (key >> node[0] & 1)]
        old, leaf = list(node), [-1, key, [item]]
        node[:] = [branch, old, leaf] if key >> branch & 1 else [branch, leaf, old]

    def leaves(self):
        """Lists of equal items in order of their strings."""
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if node[0] < 0:
                yield node[2]
            else:
                stack += [node[2], node[1]]


def sort_suffixes(raw: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``raw[start : start + depth]`` and, in that order, the number of their group of equals."""
    n = len(starts)
    order = np.arange(n)
    group = np.zeros(n, dtype=np.int64)
    open_ = np.ones(n, dtype=bool)
    at = 0
    while at < min(SHALLOW_BYTES, depth) and open_.any():
        where = np.flatnonzero(open_)
        keys = _characters(raw, starts[order[where]], at, depth)
        inner = np.lexsort((keys, group[where]))
        order[where], keys, of = order[where][inner], keys[inner], group[where]
        new = np.ones(len(where), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
        first = np.flatnonzero(new)
        group[where] = where[first][np.cumsum(new) - 1]
        single = np.diff(np.append(first, len(where))) == 1
        open_[where] = ~single[np.cumsum(new) - 1]
        at += 8
    if at < depth and open_.any():
        where = np.flatnonzero(open_)
        cuts = np.flatnonzero(np.diff(group[where], prepend=-1))
        text = raw.tobytes()
        rest = depth - at
        for begin, end in zip(cuts, np.append(cuts[1:], len(where))):
            slots = where[begin:end]
            trie = BlindTrie(8 * rest)
            for item in order[slots].tolist():
                s = int(starts[item]) + at
                trie.insert(int.from_bytes(text[s : s + rest], "big"), item)
            place = int(slots[0])
            for items in trie.leaves():
                order[place : place + len(items)] = items
                group[place : place + len(items)] = place
                place += len(items)
    return order, group
