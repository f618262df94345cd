"""Minimal deterministic acceptors of word lists, and pairs of their words one edit apart.

Composing an acceptor with a transducer that allows one edit and with the acceptor
again accepts just the pairs of words that differ by one letter inserted, deleted
or replaced. The composition is walked without being built: up to the edit both
sides are in the same state, and behind it they must go on with the same letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations


class Acceptor:
    """The minimal acceptor of distinct words given in code point order.

    ``arcs`` has, for each state, the next state by letter and the number of
    accepted words that come before those behind the letter, so that a path
    adds up to its word's place in the list.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        # States of the last word that later words may still add to: whether final, and letters with frozen states.
        path: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        last = ""
        for word in words:
            same = 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                same += 1
            self._freeze(path, last, same)
            path += [([False], []) for _ in range(len(word) - same)]
            path[-1][0][0] = True
            last = word
        self._freeze(path, last, 0)
        self.start = self._state(*path[0])

    def _freeze(self, path: list, word: str, down_to: int) -> None:
        while len(path) > down_to + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, final: list[bool], letters: list[tuple[str, int]]) -> int:
        """The state with this future, made if there is none yet."""
        key = (final[0], *letters)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            before, arcs = int(final[0]), {}
            for letter, state in letters:
                arcs[letter] = (state, before)
                before += self._sizes[state]
            self.arcs.append(arcs)
            self.final.append(final[0])
            self._sizes.append(before)
        return self._known[key]

    def _shared(self, p: int, q: int, barred: str = "") -> Iterator[tuple[int, int]]:
        """Places, behind two states, of the endings that both accept and that don't begin with the barred letter."""
        stack = [(p, 0, q, 0, barred)]
        while stack:
            p, i, q, j, barred = stack.pop()
            if self.final[p] and self.final[q]:
                yield i, j
            left, right = self.arcs[p], self.arcs[q]
            for letter in left.keys() & right.keys():
                if letter != barred:
                    (s, a), (t, b) = left[letter], right[letter]
                    stack.append((s, i + a, t, j + b, ""))

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """Places in the word list of each pair one edit apart, once; of an insertion the longer word comes first."""
        stack = [(self.start, 0)]
        while stack:
            state, at = stack.pop()
            arcs = self.arcs[state]
            stack += [(s, at + a) for s, a in arcs.values()]
            for (s, a), (t, b) in combinations(arcs.values(), 2):
                for i, j in self._shared(s, t):
                    yield at + a + i, at + b + j
            # Of equal letters in a row, the last counts as the inserted one.
            for letter, (s, a) in arcs.items():
                for i, j in self._shared(s, state, letter):
                    yield at + a + i, at + j
