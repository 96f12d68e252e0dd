"""Order suffixes by deep-shallow sorting.

Suffixes are first split by a multikey quicksort that looks at a few characters only. Groups
that still agree there share long prefixes; a blind trie orders each of them, which compares
one character at each branch and whole strings only once per insertion.
"""

from __future__ import annotations

from creaseline.llm.common import ships_with_tasks

SHALLOW = 8

ships_with_tasks(__name__)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Strings by the characters where they part; a branch is [depth, {character: child}], a leaf the strings' numbers.

    The end of a string counts as a character before all others.
    """

    def __init__(self, strings: list[bytes], first: int) -> None:
        self.strings, self.root = strings, (first,)

    def add(self, number: int) -> None:
        new, node = self.strings[number], self.root
        while isinstance(node, list):
            node = node[1].get(self._at(new, node[0])) or next(iter(node[1].values()))
        old = self.strings[node[0]]
        depth = common_prefix(new, old)
        parent, edge, node = None, None, self.root
        while isinstance(node, list) and node[0] < depth:
            parent, edge = node, self._at(new, node[0])
            node = node[1][edge]
        if depth == len(new) == len(old):
            if isinstance(node, list):  # both strings end at this branch
                parent, edge = node, -1
                node = node[1][-1]
            node = (*node, number)
        elif isinstance(node, list) and node[0] == depth:
            node[1][self._at(new, depth)] = (number,)
        else:
            node = [depth, {self._at(old, depth): node, self._at(new, depth): (number,)}]
        if parent:
            parent[1][edge] = node
        else:
            self.root = node

    @staticmethod
    def _at(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    def ordered(self) -> tuple[list[int], list[int]]:
        """The strings' numbers in order, and each one's common prefix with the one before (the first has 0)."""
        order, shared, stack = [], [], [(self.root, 0)]
        while stack:
            node, before = stack.pop()
            if isinstance(node, list):
                children = sorted(node[1].items(), reverse=True)
                stack += [(child, node[0]) for _, child in children[:-1]] + [(children[-1][1], before)]
            else:
                order += node
                shared += [before] + [len(self.strings[node[0]])] * (len(node) - 1)
        return order, shared


def suffix_order(strings: list[bytes], skip: int = 0) -> tuple[list[int], list[int]]:
    """Numbers of ``strings`` in order, and each one's common prefix with the one before it (the first has 0).

    All strings must share their first ``skip`` bytes. Equal strings stay in the order given.
    """
    order, shared, stack = [], [], [(list(range(len(strings))), skip, 0)]
    while stack:
        group, depth, before = stack.pop()
        if len(group) == 1:
            order += group
            shared.append(before)
        elif depth >= skip + SHALLOW:
            trie = BlindTrie(strings, group[0])
            for number in group[1:]:
                trie.add(number)
            numbers, prefixes = trie.ordered()
            order += numbers
            shared += [before, *prefixes[1:]]
        else:
            keys = [strings[n][depth:depth + 1] for n in group]
            pivot = keys[len(keys) // 2]
            parts = [[n for n, k in zip(group, keys, strict=True) if k < pivot], [n for n, k in zip(group, keys, strict=True) if k == pivot],
                     [n for n, k in zip(group, keys, strict=True) if k > pivot]]
            # Strings that end here are equal: the trie keeps them together.
            steps = [(part, skip + SHALLOW if i == 1 and not pivot else depth + (i == 1)) for i, part in enumerate(parts) if part]
            stack += [(part, at, depth if j else before) for j, (part, at) in reversed(list(enumerate(steps)))]
    return order, shared
