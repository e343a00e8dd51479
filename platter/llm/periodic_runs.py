"""Find stretches of text that repeat themselves word by word, and collapse them to one period.

A run is a stretch of words in which words ``period`` apart are the same, at least twice the period
long, and which no neighbouring word extends. Each batch of texts is compressed into one grammar by
recursive pairing (Re-Pair): frequent neighbours become a new symbol, again and again. Every run then
crosses the boundary inside the smallest symbol that holds it, so it is enough to look once at each
symbol's boundary, wherever and however often the symbol occurs. Runs are carried to all places the
symbol is derived at; pieces of a run that a symbol's end had cut off are merged into the whole one.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 12
_BATCH_WORDS = 1_000_000
_LEAST_SHORTENING = 0.005
_FAR = np.iinfo(np.int64).max // 4
_RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(text: Column | str, min_length: int = MIN_LENGTH) -> Column:
    """``(n_words, runs, collapsed)`` of a text.

    Words are what ASCII white space separates. ``runs`` lists every run of at least ``min_length``
    words as (number of its first word from 0, length, smallest period), by start and period.
    ``collapsed`` joins with single spaces the words that no run repeats: of each run only the first
    period stays. Null and empty texts have no words, no runs and collapse to the empty text.
    """

    def batch(texts: pa.Array) -> pa.Array:
        counts, places, collapsed = [], [], []
        for words in _word_batches(texts):
            runs = _runs_of(words, min_length)
            first = np.searchsorted(runs[:, 0], np.arange(len(words) + 1))
            for i, of_text in enumerate(words):
                own = runs[first[i] : first[i + 1], 1:]
                counts.append(len(of_text))
                places.append(own)
                collapsed.append(b" ".join(_without_repeats(of_text, own)))
        ends = np.cumsum([0, *map(len, places)])
        start, end, period = np.concatenate([np.empty((0, 3), np.int64), *places]).T
        found = pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)], fields=list(_RUN))
        columns = [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return F.arrow_udf(batch, _RESULT)(text)


def _word_batches(texts: pa.Array):
    """Lists of the texts' words, about a million words at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode().split())
        size += len(held[-1])
        if size >= _BATCH_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return list(compress(words, np.cumsum(change[:-1]) == 0))


def _runs_of(texts: list[list[bytes]], min_length: int) -> np.ndarray:
    """Rows (text, start, end, period) of all runs, by text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    if len(words) < min_length:
        return np.empty((0, 4), np.int64)
    grammar = _Grammar(words, np.repeat(np.arange(len(texts)), sizes))
    found = _boundary_runs(grammar, min_length)
    return _merged(*_translated(grammar, found), first)


class _Grammar:
    """Binary rules for a batch of texts. Symbol k expands to ``left[k] right[k]``; texts end in one root each."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.words = words
        self.terminals = int(words.max()) + 1
        none = np.full(self.terminals, -1, np.int64)
        self.left, self.right = [none], [none]
        self.length, self.place = [np.ones(self.terminals, np.int64)], [none]
        self._size = self.terminals
        self._symbols, self._starts, self._text = words, np.arange(len(words)), text
        while self._replace_frequent():
            pass
        while self._pair_up():
            pass
        self.levels = [len(x) for x in self.left]
        self.left, self.right, self.length, self.place = (np.concatenate(x) for x in (self.left, self.right, self.length, self.place))
        self.roots, self.root_starts, self.root_texts = self._symbols, self._starts, self._text

    def _replace_frequent(self) -> bool:
        """One round of pairing: replace every pair that is more frequent than the pairs overlapping it.

        Frequencies count by powers of two, and a checksum decides between like ones: so overlapping
        pairs do not wait for one another in long chains. Rounds that shorten little are left out.
        """
        if len(self._symbols) < 2:
            return False
        codes = pd.factorize(self._symbols[:-1] * self._size + self._symbols[1:])[0]
        times = np.bincount(codes)[codes]
        scattered = (codes * 0x9E3779B1) & 0xFFFFFFFF
        weight = (np.frexp(times)[1].astype(np.int64) << 32) + scattered
        weight[(self._text[:-1] != self._text[1:]) | (times < 2)] = -1
        # Equal neighbours (a a a ...) form blocks; within a block every second pair is taken.
        opens = np.flatnonzero(np.diff(weight, prepend=-2))
        of_block = weight[opens]
        around = np.concatenate([[-1], of_block, [-1]])
        chosen = (of_block > around[:-2]) & (of_block > around[2:])
        size = np.diff(opens, append=len(weight))
        at = np.flatnonzero(np.repeat(chosen, size) & ((np.arange(len(weight)) - np.repeat(opens, size)) % 2 == 0))
        again = np.bincount(codes[at], minlength=1) > 1
        at = at[again[codes[at]]]
        return self._merge(at, codes) and len(at) > _LEAST_SHORTENING * len(codes)

    def _pair_up(self) -> bool:
        """Join neighbours two by two until every text is one symbol."""
        begins = np.flatnonzero(np.diff(self._text, prepend=-1))
        in_text = np.arange(len(self._text)) - np.repeat(begins, np.diff(begins, append=len(self._text)))
        at = np.flatnonzero((in_text[:-1] % 2 == 0) & (self._text[:-1] == self._text[1:]))
        return self._merge(at, np.arange(len(self._text)))

    def _merge(self, at: np.ndarray, codes: np.ndarray) -> bool:
        """Replace the symbols at and after each place by one; equal codes get the same new symbol."""
        if not len(at):
            return False
        _, where, rule = np.unique(codes[at], return_index=True, return_inverse=True)
        left, right = self._symbols[at[where]], self._symbols[at[where] + 1]
        place = self._starts[at[where]]
        length = np.append(self._starts, len(self.words))[at[where] + 2] - place
        for kept, new in ((self.left, left), (self.right, right), (self.length, length), (self.place, place)):
            kept.append(new)
        symbols = self._symbols.copy()
        symbols[at] = self._size + rule
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        self._symbols, self._starts, self._text = symbols[stays], self._starts[stays], self._text[stays]
        self._size += len(where)
        return True


def _repeat_distances(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, how far on and how far back the same ``width`` words are found again.

    Places are compared by checksum, so a distance may be too short, never too long.
    """
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    size, sums = len(words) - width + 1, np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        sums = sums * np.uint64(0xD6E8FEB86659FD93) + mixed[k : k + size]
    order = np.argsort(sums, kind="stable")
    gap = np.where(sums[order][1:] == sums[order][:-1], np.diff(order), _FAR)
    on, back = np.full(len(words), _FAR), np.full(len(words), _FAR)
    on[order[:-1]], back[order[1:]] = gap, gap
    return on, back


def _boundary_runs(g: _Grammar, min_length: int) -> tuple[np.ndarray, ...]:
    """Runs across the boundary of each symbol: (symbol, start, end, period), places from the symbol's start.

    All but one period of a run recurs a period away, at least half of ``min_length`` words. Symbols
    whose boundary touches no such recurrence inside the symbol cannot have a run there.
    """
    width = (min_length + 1) // 2
    on, back = _repeat_distances(g.words, width)
    symbols = np.flatnonzero((g.length >= min_length) & (g.left >= 0))
    start, end = g.place[symbols], g.place[symbols] + g.length[symbols]
    boundary = start + g.length[g.left[symbols]]
    recurs = np.zeros(len(symbols), bool)
    for k in range(width + 1):
        at = boundary - k
        inside = (at >= start) & (at + width <= end)
        at = np.where(inside, at, 0)
        recurs |= inside & ((at + on[at] + width <= end) | (at - back[at] >= start))
    found = [np.empty((0, 4), np.int64)]
    for symbol, a, b, c in zip(symbols[recurs], start[recurs], boundary[recurs], end[recurs]):
        runs = _crossing(g.words[a:c], int(b - a), min_length)
        found.append(np.column_stack([np.full(len(runs), symbol), runs]))
    return np.concatenate(found)


def _crossing(words: np.ndarray, cut: int, min_length: int) -> np.ndarray:
    """Runs (start, end, period) of ``words`` with words on both sides of ``cut``, by common extensions of both sides."""
    size = len(words)
    sep = np.array([-1])
    forward = _prefix_matches(np.concatenate([words[cut:], sep, words]).tolist())
    backward = _prefix_matches(np.concatenate([words[:cut][::-1], sep, words[::-1]]).tolist())
    forward, backward = np.append(forward, 0), np.append(backward, 0)
    right, left = np.arange(1, size - cut + 1), np.arange(1, cut + 1)
    # Periods that fit between the cut and the run's end, then those that fit between its start and the cut.
    before = backward[cut + 1 + size - cut - right]
    after = np.where(right < size - cut, forward[right], 0)
    runs = [np.column_stack([cut - before, cut + right + after, right])]
    after = forward[size - cut + 1 + cut - left]
    before = np.where(left < cut, backward[left], 0)
    runs.append(np.column_stack([cut - left - before, cut + after, left]))
    runs = np.concatenate(runs)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(min_length, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _prefix_matches(s: list[int]) -> np.ndarray:
    """How many items at each place equal the first ones (the Z function)."""
    size = len(s)
    z = [0] * size
    left = right = 0
    for i in range(1, size):
        if i < right:
            k = z[i - left]
            if k < right - i:
                z[i] = k
                continue
            k = right - i
        else:
            k = 0
        while i + k < size and s[k] == s[i + k]:
            k += 1
        z[i] = k
        left, right = i, i + k
    return np.array(z, np.int64)


def _translated(g: _Grammar, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end, period) of the symbols' runs at every place where the symbols are derived."""
    own = np.bincount(found[:, 0], minlength=len(g.left))
    offset = np.cumsum(own) - own
    holds = own > 0
    low = g.levels[0]
    for size in g.levels[1:]:
        level = slice(low, low + size)
        holds[level] |= holds[g.left[level]] | holds[g.right[level]]
        low += size
    text, symbol, place = g.root_texts, g.roots, g.root_starts
    rows = [np.empty((0, 4), np.int64)]
    while True:
        deep = holds[symbol]
        text, symbol, place = text[deep], symbol[deep], place[deep]
        if not len(symbol):
            return tuple(np.concatenate(rows).T)
        n = own[symbol]
        which = np.repeat(offset[symbol] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = np.repeat(place, n)
        rows.append(np.column_stack([np.repeat(text, n), at + found[which, 1], at + found[which, 2], found[which, 3]]))
        right_place = place + g.length[g.left[symbol]]
        text, place = np.concatenate([text, text]), np.concatenate([place, right_place])
        symbol = np.concatenate([g.left[symbol], g.right[symbol]])


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Leave out pieces of longer runs with the same period; number words from each text's first."""
    order = np.lexsort((-end, start, period, text))
    text, start, end, period = (x[order] for x in (text, start, end, period))
    group = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(period, prepend=-1) != 0))
    # Ends grow from group to group, so that one running maximum serves all groups.
    lifted = end + group * (int(end.max(initial=0)) + 1)
    longest = np.maximum.accumulate(lifted)
    whole = lifted > np.concatenate([[-1], longest[:-1]])
    runs = np.column_stack([text, start - first[text], end - first[text], period])[whole]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
