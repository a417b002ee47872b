"""Deep-shallow sorting of byte strings that may share long prefixes."""

from __future__ import annotations

ENDED = -1  # branch of strings that end where others go on


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (different.bit_length() + 7) // 8


class _Node:
    """Inner node of a blind trie: only the depth at which its strings part, and the byte that leads to each child."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def _byte(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else ENDED


def _blind_trie(strings: list[bytes], own: list[int]):
    """A trie over ``own``; leaves are lists of equal strings.

    A string goes down by the branching bytes alone, which leads to a leaf that shares the most with
    any in the trie. One comparison with it tells where the new branch belongs.
    """
    root: _Node | list[int] = [own[0]]
    for i in own[1:]:
        s, node = strings[i], root
        while isinstance(node, _Node):
            node = node.children.get(_byte(s, node.depth)) or next(iter(node.children.values()))
        other = strings[node[0]]
        shared = common_prefix(s, other)
        if shared == len(s) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Node) and node.depth < shared:
            parent, node = node, node.children[_byte(s, node.depth)]
        if isinstance(node, _Node) and node.depth == shared:
            node.children[_byte(s, shared)] = [i]
            continue
        branch = _Node(shared, {_byte(other, shared): node, _byte(s, shared): [i]})
        if parent is None:
            root = branch
        else:
            parent.children[_byte(s, parent.depth)] = branch
    return root


def _walk(root, strings: list[bytes], order: list[int], shared: list[int], lead: int) -> None:
    """Append the trie's strings in order; ``lead`` is what the first one shares with the string before it."""
    work = [(root, lead)]
    while work:
        node, lead = work.pop()
        if isinstance(node, _Node):
            children = [node.children[b] for b in sorted(node.children)]
            work += [(c, node.depth) for c in reversed(children[1:])]
            work.append((children[0], lead))
        else:
            order += node
            shared += [lead] + [len(strings[node[0]])] * (len(node) - 1)


def sort_suffixes(strings: list[bytes], shallow: int = 4) -> tuple[list[int], list[int]]:
    """Order of ``strings``, and what each shares with the one before it in that order (0 for the first).

    Multikey quicksort splits them by one byte at a time down to a ``shallow`` depth. Groups that
    are still together there are likely to share much more, so a blind trie orders those.
    """
    order: list[int] = []
    shared: list[int] = []
    work = [(list(range(len(strings))), 0, 0)]
    while work:
        own, depth, lead = work.pop()
        if not own:
            continue
        if len(own) == 1 or depth >= shallow:
            _walk(_blind_trie(strings, own), strings, order, shared, lead)
            continue
        pivot = _byte(strings[own[len(own) // 2]], depth)
        less, same, more = [], [], []
        for i in own:
            b = _byte(strings[i], depth)
            (less if b < pivot else more if b > pivot else same).append(i)
        # A group's first string shares ``depth`` bytes with the group before it, if there is one.
        work.append((more, depth, depth))
        if pivot == ENDED:
            order += same
            shared += [lead] + [depth] * (len(same) - 1)
        else:
            work.append((same, depth + 1, depth if less else lead))
            work.append((less, depth, lead))
    return order, shared
