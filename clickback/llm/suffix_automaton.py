"""Suffix automata over word sequences, for the longest match at each word."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """All substrings of the sequences added, with how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Give the shorter substrings of `target` that follow `state` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int], weight: int = 1) -> None:
        """Add a sequence that occurs `weight` times."""
        last = 0
        for symbol in sequence:
            target = self.next[last].get(symbol)
            if target is not None:
                if self.length[target] != self.length[last] + 1:
                    target = self._split(last, symbol, target)
                last = target
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                state = last
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][symbol]
                    if self.length[target] != self.length[state] + 1:
                        target = self._split(state, symbol, target)
                    self.link[new] = target
                last = new
            self.count[last] += weight

    def recurring(self) -> list[int]:
        """For each state the length of its longest substring, or suffix of one, that occurs twice or more."""
        order = np.argsort(np.array(self.length), kind="stable").tolist()
        counts, longest = self.count[:], [0] * len(order)
        for state in reversed(order[1:]):
            counts[self.link[state]] += counts[state]
        for state in order[1:]:
            longest[state] = self.length[state] if counts[state] > 1 else longest[self.link[state]]
        return longest


def repeated_windows(contents: list[np.ndarray], twice: list[bool], width: int) -> list[np.ndarray]:
    """For each content where the windows of `width` start that the shard holds twice or more.

    The automaton of all contents is built first; then each is streamed through it for its matching statistics.
    """
    automaton = SuffixAutomaton()
    sequences = [content.tolist() for content in contents]
    for sequence, more in zip(sequences, twice, strict=True):
        automaton.add(sequence, 1 + more)
    longest, found = automaton.recurring(), []
    for sequence in sequences:
        state, starts = 0, []
        for start, symbol in enumerate(sequence, 1 - width):
            state = automaton.next[state][symbol]
            if longest[state] >= width and start >= 0:
                starts.append(start)
        found.append(np.array(starts, np.int64))
    return found
