"""External induced sorting of suffixes with their common prefixes.

A suffix is S-type if it is smaller than the one after it, else L-type.  The
leftmost suffixes of runs of S-type (LMS) are sorted first; from them all L-type
and then all S-type suffixes are induced: a suffix taken from the queues in
order puts the one before it into the queue of its first symbol.  Entries carry
the length of the prefix they share with their neighbour, which grows by one
with each step.  Symbols are taken in order, so one first-in first-out queue per
symbol makes a priority queue; what exceeds memory lies in a file.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

#: Stands for a common prefix that has no end yet.
OPEN = 2**30

#: Reduced strings up to this length are ranked in memory, longer ones by induced sorting again.
IN_MEMORY = 1 << 24

#: Entries that the queues of one string hold in memory.
HELD = 1 << 22


class SymbolQueues:
    """Suffix tuples (position, common prefix) queued by symbol, in a file beyond ``HELD`` entries."""

    def __init__(self) -> None:
        self.parts: dict[int, list] = defaultdict(list)
        self.held = 0
        self.file = None

    def push(self, symbol: int, positions: np.ndarray, common: np.ndarray) -> None:
        self.parts[symbol].append((positions, common))
        self.held += len(positions)
        if self.held > HELD:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts.values():
            for i, part in enumerate(parts):
                if isinstance(part[0], np.ndarray):
                    at = self.file.tell()
                    self.file.write(np.stack(part).astype(np.int32).tobytes())
                    parts[i] = (at, len(part[0]))
        self.held = 0

    def take(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        """All entries of a symbol in order; they leave the queue."""
        out = []
        for first, second in self.parts.pop(symbol, []):
            if isinstance(first, np.ndarray):
                self.held -= len(first)
                out.append((first, second))
            else:
                self.file.seek(first)
                out.append(np.frombuffer(self.file.read(8 * second), dtype=np.int32).reshape(2, second))
        if not out:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def range_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low..high]`` for each pair, both ends included."""
    span = high - low + 1
    level = np.frexp(span)[1] - 1
    out = np.empty(len(low), dtype=values.dtype)
    table, step = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            table = np.minimum(table[:-step], table[step:])
            step *= 2
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[low[at]], table[high[at] - step + 1])
    return out


class _Inducer:
    """One text with its suffix types; induces the order of all suffixes from that of the LMS suffixes."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.text, self.symbols = text, symbols
        self.run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
        rising = np.append(text[self.run_ends[:-1]] < text[self.run_ends[:-1] + 1], True)
        self.small = np.repeat(rising, np.diff(self.run_ends, prepend=-1))
        self.lms = (np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1).astype(np.int32)

    def _run(self, position: int) -> int:
        """Equal symbols from a position on: what the last L-type and the first S-type suffix of a symbol share."""
        return int(self.run_ends[np.searchsorted(self.run_ends, position)]) - int(position) + 1

    def _induce(self, positions, common, small, queues, since) -> None:
        """Queue the suffixes before ``positions`` that have the wanted type.

        ``since`` holds per symbol the least common prefix since its last entry.
        """
        index = np.flatnonzero((positions > 0) & (self.small[positions - 1] == small))
        symbols = self.text[positions[index] - 1]
        order = np.argsort(symbols.astype(np.uint16) if self.symbols < 1 << 16 else symbols, kind="stable")
        index, symbols = index[order], symbols[order]
        if len(index):
            new = np.append(True, symbols[1:] != symbols[:-1])
            low = np.where(new, 0, np.append(0, index[:-1] + 1))
            least = range_least(common, low, index)
            firsts = np.flatnonzero(new)
            least[firsts] = np.minimum(least[firsts], since[symbols[firsts]])
            least = np.minimum(least + 1, OPEN)
            before = positions[index] - 1
        np.minimum(since, common.min(), out=since)
        if len(index):
            ends = np.append(firsts[1:], len(index))
            tail = np.append(np.minimum.accumulate(common[::-1])[::-1], np.int32(OPEN))
            since[symbols[firsts]] = tail[index[ends - 1] + 1]
            for a, b, symbol in zip(firsts.tolist(), ends.tolist(), symbols[firsts].tolist()):
                queues.push(symbol, before[a:b], least[a:b])

    def order(self, lms: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All suffixes but the last from the greatest to the least, in parts, with the prefix shared with the one before."""
        waiting, large = SymbolQueues(), SymbolQueues()
        since = np.full(self.symbols, -1, dtype=np.int32)
        bounds = np.searchsorted(self.text[lms], np.arange(self.symbols + 1))
        for symbol in range(self.symbols):
            last = None
            now, shared = waiting.take(symbol)
            while len(now):
                large.push(symbol, now, shared)
                last = now[-1]
                self._induce(now, shared, False, waiting, since)
                now, shared = waiting.take(symbol)
            a, b = bounds[symbol], bounds[symbol + 1]
            if b > a:
                shared = common[a:b].copy()
                shared[0] = 0 if last is None else min(self._run(last), self._run(lms[a]))
                self._induce(lms[a:b], shared, False, waiting, since)
        since[:] = -1
        for symbol in range(self.symbols - 1, -1, -1):
            last = None
            now, shared = waiting.take(symbol)
            while len(now):
                yield now, shared
                last = now[-1]
                self._induce(now, shared, True, waiting, since)
                now, shared = waiting.take(symbol)
            now, shared = large.take(symbol)
            if len(now):
                seam = 0 if last is None else min(self._run(last), self._run(now[-1]))
                now, shared = now[::-1], np.append(np.int32(seam), shared[:0:-1])
                yield now, shared
                self._induce(now, shared, True, waiting, since)


def _ranked(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of a string in memory by their first ``depth`` symbols at least, and common prefixes.

    A rank is the number of smaller suffixes as far as known; only tied ones are ranked again by twice as many symbols.
    """
    _, at, n = np.unique(text, return_inverse=True, return_counts=True)
    first = np.cumsum(n) - n
    levels, step, tied = [first[at].astype(np.int32)], 1, np.flatnonzero(n[at] > 1)
    while step < depth and len(tied):
        rank = levels[-1].copy()
        after = np.append(rank, np.full(step, -1, dtype=np.int32))[tied + step].astype(np.int64) + 1
        keys = rank[tied].astype(np.int64) * (len(text) + 1) + after
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        group = np.append(True, rank[tied[1:]] != rank[tied[:-1]])
        place = np.arange(len(tied))
        start = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank[tied] += start.astype(np.int32)
        levels.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    order = np.argsort(levels[-1], kind="stable")
    one, other, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(text), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((one < len(text)) & (other < len(text)))
        same = inside[levels[k][one[inside]] == levels[k][other[inside]]]
        one[same] += 1 << k
        other[same] += 1 << k
        common[1 + same] += 1 << k
    return order, common


def _common_prefixes(text: np.ndarray, lms: np.ndarray, order: np.ndarray, alike: np.ndarray, depth: int) -> np.ndarray:
    """Symbols that each LMS suffix in order shares with the one before, from the number of alike pieces.

    The pieces after those differ, so few symbols are left to compare.
    """
    skip = np.minimum(order[:-1] + alike[1:], len(lms) - 1)
    common = np.append(0, lms[skip] - lms[order[:-1]])
    todo = 1 + np.flatnonzero(common[1:] < depth)
    while len(todo):
        one, other = lms[order[todo - 1]] + common[todo], lms[order[todo]] + common[todo]
        todo = todo[text[one] == text[other]]
        common[todo] += 1
        todo = todo[common[todo] < depth]
    return common


def sorted_suffixes(text: np.ndarray, symbols: int, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Suffixes of ``text`` from the greatest to the least, each with the prefix shared with the one before it.

    ``text`` holds whole numbers below ``symbols``, fewer than 2**31 of them, and ends with its only 0.
    Suffixes that share ``depth`` symbols or more may come in any order, with a
    common prefix of at least ``depth``.
    """
    inducer = _Inducer(text, symbols)
    lms = inducer.lms
    if len(lms) > 1:
        is_lms = np.zeros(len(text), dtype=bool)
        is_lms[lms] = True
        by_symbol = lms[np.argsort(text[lms], kind="stable")]
        found, shares, least = [], [], OPEN
        for now, shared in inducer.order(by_symbol, np.full(len(lms), OPEN, dtype=np.int32)):
            at = np.flatnonzero(is_lms[now])
            if not len(at):
                least = min(least, int(shared.min()))
                continue
            part = range_least(shared, np.append(0, at[:-1] + 1), at)
            part[0] = min(part[0], least)
            found.append(now[at])
            shares.append(part)
            least = int(shared[at[-1] + 1:].min(initial=OPEN))
        pieces = np.append(np.concatenate(found), len(text) - 1)[::-1]
        common = np.append(0, np.append(np.concatenate(shares), 0)[:0:-1])
        number = np.zeros(len(text), dtype=np.int32)
        number[pieces] = np.cumsum(common < OPEN) - 1
        reduced = number[lms]
        if int(reduced.max()) == len(lms) - 1:
            order, alike = np.argsort(reduced), np.zeros(len(lms), dtype=np.int64)
        elif len(lms) <= IN_MEMORY:
            order, alike = _ranked(reduced, depth // 2 + 1)
        else:
            parts = [*sorted_suffixes(reduced, int(reduced.max()) + 1, depth)]
            order = np.append(np.concatenate([x for x, _ in parts]), len(lms) - 1)[::-1]
            alike = np.append(0, np.append(np.concatenate([x for _, x in parts]), 0)[:0:-1])
        common = _common_prefixes(text, lms, order, alike, depth).astype(np.int32)
        lms = lms[order]
    else:
        common = np.zeros(len(lms), dtype=np.int32)
    yield from inducer.order(lms, common)
