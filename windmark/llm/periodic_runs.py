"""Stretches of a text that repeat with a fixed period, as stuck generators and broken crawls leave them.

A run is a stretch of words in which words ``period`` apart are equal, as long as
possible and several periods long.  Runs are found by internal pattern matching.  Blocks
of 2, 4, 8 ... words that repeat stand side by side in a suffix array.  For every block
whose start is a multiple of its length, a wavelet tree over that array gives the next
place where it occurs (the range successor).  If that is near, the distance may be the
period of a run, and comparing the words around settles it.

Blocks that are periodic themselves occur at whole progressions of places.  Their common
difference is one candidate.  For longer periods, two blocks take their place that hold the
word at which the progression breaks off to the left or right, and so occur only here and there.

Many texts are searched at once: words of different texts count as different.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Blocks have at least 2 ** 3 words: a run of 24 words and three periods always holds two equal ones.
FIRST_LEVEL = 3
BATCH_WORDS = 1 << 18

Run = tuple[int, int, int]


class WaveletTree:
    """A sequence of whole numbers, stored bit by bit, that finds the next greater one in any range of places."""

    def __init__(self, values: np.ndarray):
        self.size, self.levels = len(values), []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, self.size - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & mask)

    def successors(self, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` among places ``first`` to ``last`` (not included), or -1."""
        # As many numbers of the range are smaller as lie left of the path to ``least``.
        start, end, smaller = first.copy(), last.copy(), np.zeros(len(first), np.int64)
        beyond = least >> len(self.levels) > 0
        for bit, words, before, zeros in self.levels:
            a, b = self._ones(words, before, start), self._ones(words, before, end)
            one = (least >> bit & 1).astype(bool)
            smaller += np.where(one, end - b - start + a, 0)
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        none = beyond | (smaller >= last - first)
        start, end, rank, found = first.copy(), last.copy(), smaller, np.zeros(len(first), np.int64)
        for bit, words, before, zeros in self.levels:
            a, b = self._ones(words, before, start), self._ones(words, before, end)
            left = end - b - start + a
            one = rank >= left
            rank, found = np.where(one, rank - left, rank), found | one.astype(np.int64) << bit
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return np.where(none, -1, found)


def repeated_blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, level)``: where blocks of 4 symbols start that occur again, sorted by what follows.

    Places whose next ``2 ** k`` symbols are equal stand together for every ``k`` from 2
    on; ``level`` is the least ``k`` at which a place parts from the one before it.
    ``symbols`` ends with one that occurs once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.concatenate([[True], np.diff(symbols[order]) != 0])
    rank, level = np.empty(n, np.int64), np.full(n, 127, np.int8)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    level[new] = 0
    # Only places in groups that still have several members are sorted on.
    open_places, k = np.flatnonzero(~(new & np.append(new[1:], True))), 0
    while len(open_places):
        places = order[open_places]
        nearer, further = rank[places], rank[np.minimum(places + (1 << k), n - 1)]
        sorting = np.argsort(nearer * n + further)
        places, nearer, further = places[sorting], nearer[sorting], further[sorting]
        order[open_places] = places
        k += 1
        new = np.concatenate([[True], (np.diff(nearer) != 0) | (np.diff(further) != 0)])
        level[open_places[new]] = np.minimum(level[open_places[new]], k)
        rank[places] = np.maximum.accumulate(np.where(new, open_places, 0))
        open_places = open_places[~(new & np.append(new[1:], True))]
    parted = level <= 2
    kept = ~(parted & np.append(parted[1:], True))
    return order[kept], level[kept]


class _Stretches:
    """Where symbols a given distance apart are equal, each stretch compared once."""

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.latest, self.found = symbols, {}, set()

    def around(self, at: int, period: int) -> tuple[int, int]:
        """The longest stretch with ``period`` that holds the symbol at ``at`` and the one a period later.

        Empty if the two differ.
        """
        start, end = self.latest.get(period, (0, 0))
        if not (start <= at and at + period < end):
            first, second = self.symbols[:-period], self.symbols[period:]
            end = at + self._equal(lambda a, b: first[at + a:at + b] == second[at + a:at + b])
            start = at - self._equal(lambda a, b: first[max(0, at - b):max(0, at - a)][::-1] == second[max(0, at - b):max(0, at - a)][::-1])
            start, end = (start, end + period) if end > at else (at, at)
            self.latest[period] = start, end
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                self.found.add((start, end - start, period))
        return start, end

    @staticmethod
    def _equal(compare: Callable[[int, int], np.ndarray]) -> int:
        """How many comparisons in a row hold, made in growing portions."""
        done, size = 0, 16
        while True:
            same = compare(done, done + size)
            if not same.all():
                return done + int(same.argmin())
            if len(same) < size:
                return done + len(same)
            done, size = done + size, 2 * size


def symbol_runs(symbols: np.ndarray) -> list[Run]:
    """All runs ``(start, length, period)`` in ``symbols``, which end with one that occurs once.

    ``period`` is the smallest one that holds throughout.
    """
    places, level = repeated_blocks(symbols)
    if not len(places):
        return []
    tree, stretches, index = WaveletTree(places), _Stretches(symbols), np.arange(len(places))
    row_of = np.full(len(symbols), -1, np.int64)
    row_of[places] = index

    def groups(k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``places``, where the group with the same ``2 ** k`` symbols begins and ends."""
        new = level <= k
        first = np.maximum.accumulate(np.where(new, index, 0))
        last = np.minimum.accumulate(np.append(np.where(new, index, len(index))[1:], len(index))[::-1])[::-1]
        return first, last

    def following(starts: np.ndarray, least: np.ndarray, group: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        rows = row_of[starts]
        return np.where(rows < 0, -1, tree.successors(group[0][rows], group[1][rows], least))

    k, halves = FIRST_LEVEL, groups(FIRST_LEVEL - 1)
    while len(symbols) >> k:
        length, blocks = 1 << k, groups(k)
        starts = np.arange(0, len(symbols) - length, length)
        starts = starts[row_of[starts] >= 0]
        if not len(starts):
            break
        half_next = following(starts, starts + 1, halves)
        # A block is periodic if its first half occurs again within it and the match goes on to its end.
        periodic = (half_next > 0) & (half_next - starts <= length // 2)
        anchors = set(starts[~periodic].tolist())
        for start, period in zip(starts[periodic].tolist(), (half_next - starts)[periodic].tolist()):
            first, last = stretches.around(start, period)
            if last >= start + length:
                anchors.update(at for at in (first - 1, last - length + 1) if at >= 0)
            else:
                anchors.add(start)
        asked = np.array(sorted(anchors), np.int64)
        least = asked + 1
        while len(asked):
            found = following(asked, least, blocks)
            near = (found > 0) & (found - asked < 2 * length)
            asked, least = asked[near], found[near] + 1
            for start, period in zip(asked.tolist(), (least - 1 - asked).tolist()):
                stretches.around(start, period)
        if not (blocks[1] - blocks[0] > 1).any():
            break
        k, halves = k + 1, blocks
    # A stretch of a multiple of its period is the same stretch.
    smallest: dict[tuple[int, int], int] = {}
    for start, size, period in stretches.found:
        smallest[start, size] = min(period, smallest.get((start, size), period))
    return sorted((start, size, period) for (start, size), period in smallest.items())


def find_runs(texts: Sequence[Sequence]) -> list[list[Run]]:
    """The runs ``(start, length, period)`` of each text, given as a sequence of words, by start and then period."""
    if not texts:
        return []
    known = defaultdict(count().__next__)
    sizes = np.array([len(text) for text in texts], np.int64)
    words = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    # Each text ends with a symbol of its own, and its words are told from those of others.
    firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.empty(firsts[-1], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    symbols[np.arange(len(words)) + owner] = words + owner * (len(known) + 1)
    symbols[firsts[1:] - 1] = np.arange(1, len(texts) + 1) * (len(known) + 1) - 1
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in symbol_runs(symbols):
        text = int(np.searchsorted(firsts, start, "right")) - 1
        found[text].append((start - int(firsts[text]), length, period))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that repeat an earlier period of a run."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def runs_udf() -> Callable[..., Column]:
    """Column function: text to ``struct(words, runs, collapsed)``.

    ``words`` counts them, ``runs`` is an array of ``struct(start, length, period)`` and
    ``collapsed`` the text with one period left of each run, its words joined by spaces.
    """

    run = "struct<start: long, length: long, period: long>"

    @F.arrow_udf(f"struct<words: long, runs: array<{run}>, collapsed: string>")
    def periodic(texts):
        import pyarrow as pa

        names = ["start", "length", "period"]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
        whole = pa.struct([("words", pa.int64()), ("runs", kind), ("collapsed", pa.string())])

        def searched(batch: list[list[bytes]]) -> pa.Array:
            found = find_runs(batch)
            return pa.StructArray.from_arrays([
                pa.array(map(len, batch), pa.int64()),
                pa.array([[dict(zip(names, run)) for run in runs] for runs in found], kind),
                pa.array([b" ".join(collapse(*both)).decode("utf-8", "replace") for both in zip(batch, found)], pa.string())],
                fields=list(whole))

        parts, batch, held = [], [], 0
        for text in texts:
            batch.append((text.as_py() or "").encode("utf-8", "replace").split())
            held += len(batch[-1])
            if held >= BATCH_WORDS:
                parts.append(searched(batch))
                batch, held = [], 0
        # The last text may have filled its batch, so that none is left over.
        if batch:
            parts.append(searched(batch))
        return pa.concat_arrays(parts) if parts else pa.array([], whole)

    return periodic


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    Words are what ASCII white space separates; null and empty texts have none.  A run has
    at least 24 words and three periods.  Other columns are ignored, repeated rows are each
    searched, and no rows give no rows.
    """
    return docs.select("doc_id", runs_udf()("text").alias("found")).select("doc_id", "found.*")


def strongest(runs: Column) -> Column:
    """The run with the most periods; of several the first, then the one with the smallest period.  Null if there is none."""
    # Fractions are compared by cross products, as quotients could round to the same number.
    better = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    return F.aggregate(runs, F.get(runs, F.lit(0)), better)
