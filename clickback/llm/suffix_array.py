"""Suffix arrays by induced sorting, and their permuted common prefixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from clickback.llm.textblocks import RangeHashes, mixed

#: Alphabets up to this size are induced a bucket at a time, larger ones a suffix at a time.
SMALL_ALPHABET = 1024


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last, a single smallest symbol, is."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    symbols = text[starts]
    rising = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(rising, np.diff(starts, append=len(text)))


def _deal(positions: np.ndarray, text: np.ndarray, buckets: dict[int, list[np.ndarray]]) -> None:
    """Append positions to the buckets of their symbols, in order."""
    if len(positions):
        symbols = text[positions]
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        edges = np.flatnonzero(np.diff(symbols, prepend=-1)).tolist()
        for start, end in zip(edges, [*edges[1:], len(symbols)], strict=True):
            buckets[int(symbols[start])].append(positions[start:end])


def _induce_buckets(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the seeds' order; each step takes a whole run of a bucket."""
    used = np.unique(text).tolist()
    seeded: dict[int, list[np.ndarray]] = defaultdict(list)
    _deal(seeds, text, seeded)

    def spread(symbol: int, buckets: dict[int, list[np.ndarray]], kind: bool) -> list[np.ndarray]:
        """The bucket's suffixes of one kind, in order, dealing out those before them."""
        done, run = [], np.concatenate([*buckets.pop(symbol, []), seeds[:0]])
        while len(run):
            done.append(run)
            before = run[run > 0] - 1
            before = before[small[before] == kind]
            same = text[before] == symbol
            _deal(before[~same], text, buckets)
            run = before[same]
        return done

    def deal_before(run: np.ndarray, buckets: dict[int, list[np.ndarray]], kind: bool) -> None:
        before = run[run > 0] - 1
        _deal(before[small[before] == kind], text, buckets)

    waiting: dict[int, list[np.ndarray]] = defaultdict(list)
    larger: dict[int, np.ndarray] = {}
    for symbol in used:
        larger[symbol] = np.concatenate([*spread(symbol, waiting, False), seeds[:0]])
        for run in seeded.get(symbol, []):
            deal_before(run, waiting, False)
    waiting = defaultdict(list, {0: [np.array([len(text) - 1])]})
    parts = []
    for symbol in reversed(used):
        parts += spread(symbol, waiting, True)
        parts.append(larger[symbol][::-1])
        deal_before(parts[-1], waiting, True)
    return np.concatenate(parts)[::-1]


def _induce_suffixes(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The same for alphabets with few suffixes a symbol."""
    ends = np.cumsum(np.bincount(text))
    heads, symbols, rising, n = [0, *ends[:-1].tolist()], text.tolist(), small.tolist(), len(text)
    order, tails = [-1] * n, ends.tolist()
    for place in reversed(seeds.tolist()):
        tails[symbols[place]] -= 1
        order[tails[symbols[place]]] = place
    for at in range(n):
        place = order[at] - 1
        if place >= 0 and not rising[place]:
            order[heads[symbols[place]]] = place
            heads[symbols[place]] += 1
    tails = ends.tolist()
    for at in range(n - 1, -1, -1):
        place = order[at] - 1
        if place >= 0 and rising[place]:
            tails[symbols[place]] -= 1
            order[tails[symbols[place]]] = place
    return np.array(order)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order. The text ends with its only 0; other symbols are positive.

    Leftmost-smaller suffixes follow a larger one. Sorting the substrings between them gives names; the names'
    own suffix array sorts those suffixes, and they induce the order of all others.
    """
    text = text.astype(np.int64)
    small = _smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    induce = _induce_buckets if text.max() <= SMALL_ALPHABET else _induce_suffixes
    if len(leftmost) < 2:
        return induce(text, small, leftmost if len(leftmost) else np.array([len(text) - 1]))
    order = induce(text, small, leftmost)
    rank = np.full(len(text), -1)
    rank[leftmost] = np.arange(len(leftmost))
    order = rank[order]
    order = order[order >= 0]
    ends = np.append(leftmost[1:] + 1, len(text))
    same = RangeHashes(mixed(text.astype(np.uint64) + np.uint64(1))).of(leftmost, ends)
    lengths = ends - leftmost
    new = (same[order][1:] != same[order][:-1]) | (lengths[order][1:] != lengths[order][:-1])
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.concatenate(([0], np.cumsum(new)))
    if not new.all():
        order = suffix_array(names)
    return induce(text, small, leftmost[order])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in `order`, by place in the text.

    Where the symbols before both suffixes agree too, the length is one less than at the place before; only the
    other places are compared.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[0]] = n
    previous[order[1:]] = order[:-1]
    agree = np.zeros(n, bool)
    inner = np.flatnonzero((previous > 0) & (previous < n))
    inner = inner[inner > 0]
    agree[inner] = text[inner - 1] == text[previous[inner] - 1]
    places = np.flatnonzero(~agree)
    hashes = RangeHashes(mixed(text.astype(np.uint64) + np.uint64(1)))
    other = previous[places]
    low, high = np.zeros(len(places), np.int64), n - np.maximum(places, other)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.of(places, places + middle) == hashes.of(other, other + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    since = np.cumsum(~agree) - 1
    return low[since] - (np.arange(n) - places[since])


def repeated_windows(contents: list[np.ndarray], twice: list[bool], width: int) -> list[np.ndarray]:
    """For each content where the windows of `width` start that the shard holds twice or more."""
    bounds = np.concatenate(([0], np.cumsum([len(c) + 1 for c in contents])))
    again = [c for c, more in zip(contents, twice, strict=True) if more]
    joined = np.concatenate([part for c in [*contents, *again] for part in (c.astype(np.int64) + 2, [1])] + [[0]])
    order = suffix_array(joined)
    prefixes = common_prefixes(joined, order)
    repeated = prefixes >= width
    repeated[order[:-1]] |= prefixes[order[1:]] >= width
    # later windows would cross into the next content
    return [np.flatnonzero(repeated[start:start + max(0, len(content) - width + 1)])
            for start, content in zip(bounds[:-1].tolist(), contents, strict=True)]
