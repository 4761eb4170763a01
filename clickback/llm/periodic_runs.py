"""Find stretches of text that repeat with a fixed period, such as looping model output or filled-in templates.

A run with period q holds the same words q apart. At several scales the k-word strings of a text are hashed, and the
smallest hash of each window of places is marked. Inside a run the same places are marked q further on, so two
neighbouring marks with equal hashes give the period, and comparing hashes of ever shorter stretches finds how far it
reaches. Strings at least as long as the period never recur within it, so no period is missed. Periods too short for a
scale of their own are found by comparing each word with that a few places further on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickback.llm.textblocks import RangeHashes, TextBlock, text_blocks

#: Periods up to this are found by direct comparison.
SHORT_PERIOD = 8
#: Growth of the longest period from one scale to the next.
SCALE_GROWTH = 1.25


@dataclass(frozen=True)
class Runs:
    """Runs as parallel arrays: the first word (counted over all rows), the word after the last, and the period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def only(self, which: np.ndarray) -> Runs:
        return Runs(self.start[which], self.end[which], self.period[which])


@lru_cache(1_000)
def _prime_factors(number: int) -> tuple[int, ...]:
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return (*found, number) if number > 1 else tuple(found)


def _sliding(values: np.ndarray, width: int, smallest: bool) -> np.ndarray:
    """Smallest (or largest) of each `width` values in a row, from running extremes of blocks of that width."""
    choose = np.minimum if smallest else np.maximum
    count = len(values) - width + 1
    filler = np.full(-len(values) % width, np.iinfo(values.dtype).max if smallest else 0, values.dtype)
    blocks = np.concatenate((values, filler)).reshape(-1, width)
    to_right = choose.accumulate(blocks, axis=1).ravel()
    to_left = choose.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(to_left[:count], to_right[width - 1:width - 1 + count])


def marked_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of `width` places."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    lowest = _sliding(hashes, width, smallest=True)
    edge = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), width, smallest=False) == hashes)


def _reach(hashes: RangeHashes, place: np.ndarray, lag: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
    """How many words from `place` on (or before it) equal those `lag` further, at most `limit`."""
    reach = np.zeros(len(place), np.int64)
    step = 1 << int(limit.max(initial=1)).bit_length()
    while step:
        fits = np.flatnonzero(reach + step <= limit)
        first = place[fits] - reach[fits] - step if back else place[fits] + reach[fits]
        same = hashes.of(first, first + step) == hashes.of(first + lag[fits], first + lag[fits] + step)
        reach[fits[same]] += step
        step >>= 1
    return reach


def _short_runs(words: np.ndarray, row: np.ndarray, least: int) -> Iterator[Runs]:
    for lag in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.zeros(len(words) + 1, np.int8)
        same[1:len(words) - lag + 1] = (words[lag:] == words[:-lag]) & (row[lag:] == row[:-lag])
        change = np.diff(same)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = end - start >= least - lag
        yield Runs(start[long], end[long] + lag, np.full(long.sum(), lag))


def _long_runs(hashes: RangeHashes, first: np.ndarray, repeats: int) -> Iterator[Runs]:
    """Runs with periods over SHORT_PERIOD, scale by scale; `first` has the first word of each row, and the end."""
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    shortest = SHORT_PERIOD + 1
    while size.max(initial=0) >= repeats * shortest:
        longest = int(shortest * SCALE_GROWTH)
        strings = hashes.windows(longest)
        strings = strings[:len(row)]
        places = marked_places(strings, (repeats - 1) * shortest - longest + 1)
        places = places[size[row[places]] >= repeats * shortest]
        order = places[np.lexsort((places, strings[places], row[places]))]
        lag = np.diff(order)
        place = order[:-1]
        found = (lag >= shortest) & (lag <= longest) & (strings[place] == strings[order[1:]]) & (row[place] == row[order[1:]])
        place, lag = place[found], lag[found]
        if len(place):
            start = place - _reach(hashes, place, lag, place - first[row[place]], back=True)
            end = place + lag + _reach(hashes, place, lag, first[row[place] + 1] - place - lag, back=False)
            yield Runs(start, end, lag)
        shortest = longest + 1


def periodic_runs(block: TextBlock, least: int = 24, repeats: int = 3) -> Runs:
    """All runs of a block with at least `least` words and `repeats` times their smallest period, by start and period."""
    words, row, first = block.word_symbols(), block.word_row, block.first_word
    if len(words) < 2:
        return Runs(*(np.empty(0, np.int64) for _ in range(3)))
    hashes = RangeHashes(words)
    parts = [*_short_runs(words, row, least), *_long_runs(hashes, first, repeats)]
    columns = np.unique(np.stack([np.concatenate([getattr(p, name) for p in parts]) for name in ("start", "period", "end")]), axis=1)
    found = Runs(columns[0], columns[2], columns[1])
    found = found.only(found.end - found.start >= np.maximum(least, repeats * found.period))
    smallest = np.ones(len(found.start), bool)
    for period in np.unique(found.period).tolist():  # a shorter period of so long a run divides it
        of_period = np.flatnonzero(found.period == period)
        for factor in _prime_factors(period):
            start, end, lag = found.start[of_period], found.end[of_period], period // factor
            smallest[of_period] &= hashes.of(start, end - lag) != hashes.of(start + lag, end)
    return found.only(smallest)


def find_periodic_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period; by start, then period) and collapsed_text.

    A run is a stretch of words that can't be extended, has at least `least` words and holds its smallest period at
    least `repeats` times (3 or more). Words are separated by ASCII white space and numbered from 0. The collapsed text
    keeps one period of each run, its words joined by one space. Null, empty and blank texts have no words and no runs,
    and collapse to an empty text. Each row is judged by itself, so repeated rows give equal results.
    """
    if repeats < 3:
        raise ValueError("a run must hold its period at least three times")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            found = periodic_runs(block, least, repeats)
            first = block.first_word
            change = np.zeros(len(block.word_start) + 1, np.int64)
            np.add.at(change, found.start + found.period, 1)
            np.add.at(change, found.end, -1)
            kept = np.cumsum(change[:-1]) == 0
            texts = []
            for row in range(block.rows):
                words = block.data[block.bounds[row]:block.bounds[row + 1]].tobytes().split()
                stay = kept[first[row]:first[row + 1]]
                texts.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay).tolist()]))
            of_row = np.searchsorted(found.start, first)
            runs = pa.StructArray.from_arrays(
                [pa.array(found.start - first[block.word_row[found.start]]), pa.array(found.end - found.start), pa.array(found.period)],
                names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), runs),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
