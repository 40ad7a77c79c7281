"""Stretches of a text that repeat themselves, found while its words are appended.

Every completed block of a power of two words gets a catcher.  It watches the
words that follow for the block to occur again, at distances from two to four
times its size; each appended word is compared with the few catchers that are
watching then.  A block caught again is a suffix that repeats, and comparing
the words before and after it tells how far.  Where the repetition is at least
as long as its distance, the text has a square, and squares that lie in one
stretch merge into a run.

Blocks are compared by names: the name of a block is a hash of those of its two
halves.  Documents are appended one after another, each followed by a word that
occurs nowhere else and so ends all repetitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ridelake.llm.batches import add_computed
from ridelake.llm.shingles import SPACED, mixed, word_hashes

LEAST_WORDS = 12
#: Words that are appended at once, unless a text has more.
_STREAM_WORDS = 1 << 16


class SquareCatcher:
    """Finds the runs of a sequence of hashed words that grows at its end, up to ``capacity`` words.

    It matters only for speed how many words an ``append`` brings.  A run is a
    stretch with period ``q``, the smallest it has, of ``least`` words and
    ``2 * q`` or more, that no neighbouring word extends.  ``least`` is 12 or more.
    """

    def __init__(self, capacity: int, longest: int | None = None, least: int = LEAST_WORDS):
        longest = min(longest or capacity, capacity)
        self.least, self.length = least, 0
        #: names[k][i] stands for the 2**k words from i on
        self.names = [np.zeros(capacity, np.uint64) for _ in range(max(2, longest.bit_length()))]
        self.watching = [k for k in range(1, len(self.names)) if k == 1 or 4 << k <= longest]
        #: start, end and period of each repetition; those that reach the end of the text may grow
        self.found = np.empty((0, 3), np.int64)

    def append(self, words: np.ndarray) -> None:
        before, self.length = self.length, self.length + len(words)
        self.names[0][before : self.length] = words
        for k in range(1, len(self.names)):
            half, start, end = 1 << (k - 1), max(0, before - (1 << k) + 1), self.length - (1 << k) + 1
            if end > start:
                below = self.names[k - 1]
                self.names[k][start:end] = mixed(below[start:end] * np.uint64(0xD1B54A32D192ED03) + below[start + half : end + half])
        open_ones = self.found[:, 1] == before
        start, end, period = self.found[open_ones].T
        self.found[open_ones, 1] = end + self._alike_after(end - period, end)
        for k in self.watching:
            self._catch(k, before)

    def _catch(self, k: int, before: int) -> None:
        """Compare the blocks of ``2**k`` words that the new words complete with those that are watching."""
        size = 1 << k
        # the smallest blocks watch for all shorter distances, too
        nearest, farthest = (1 if k == 1 else 2 * size), 4 * size
        at = np.arange(max(nearest, before - size + 1), self.length - size + 1)
        if not len(at):
            return
        names, last, caught = self.names[k], (at - nearest) >> k, []
        for back in range(-(-(farthest - nearest) // size)):
            block = (last - back) << k
            same = np.flatnonzero((names[np.maximum(block, 0)] == names[at]) & (block >= 0) & (at - block < farthest))
            caught.append(np.stack((block[same], at[same]), 1))
        first, again = np.concatenate(caught).T
        # inside a run of a period up to the size of the block, only its multiples are found again
        shorter = self.found[self.found[:, 2] <= size]
        if len(first) and len(shorter):
            shorter = shorter[np.argsort(shorter[:, 0], kind="stable")]
            reach = np.concatenate(([-1], np.maximum.accumulate(shorter[:, 1])))
            new = reach[np.searchsorted(shorter[:, 0], first, "right")] < again + size
            first, again = first[new], again[new]
        if len(first):
            start = first - self._alike_before(first, again)
            end = again + size + self._alike_after(first + size, again + size)
            self._merge(np.stack((start, end, again - first), 1))

    def _merge(self, repetitions: np.ndarray) -> None:
        """Add squares, and what may still become one; of equal stretches the one with the smallest period stays."""
        every = np.concatenate((self.found, repetitions))
        start, end, period = every.T
        every = every[(end - start >= 2 * period) | (end == self.length)]
        every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
        square = every[:, 1] - every[:, 0] >= 2 * every[:, 2]
        same = (every[1:, :2] == every[:-1, :2]).all(axis=1) & ((square[1:] & square[:-1]) | (every[1:, 2] == every[:-1, 2]))
        self.found = every[np.concatenate(([True], ~same))[: len(every)]]

    def _alike_after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words from ``one`` on equal those from ``other`` on, which comes later."""
        return self._alike(one, other, lambda at, size: at, lambda at, size: at + size <= self.length, 1)

    def _alike_before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words up to ``one`` equal those up to ``other``, which comes later."""
        return -self._alike(one, other, lambda at, size: at - size, lambda at, size: at - size - (other - one) >= 0, -1)

    def _alike(self, one, other, block, inside, step) -> np.ndarray:
        moved = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.names))):
            names, size, going = self.names[k], 1 << k, np.arange(len(one))
            while len(going):
                going = going[inside(other + moved, size)[going]]
                left, right = one[going] + moved[going], other[going] + moved[going]
                going = going[names[block(left, size)] == names[block(right, size)]]
                moved[going] += step * size
                if k < len(self.names) - 1:
                    # a second step of this size would have been one of the size above
                    break
        return moved

    def runs(self) -> np.ndarray:
        """Start, end and period of each run so far, by start and then period."""
        self._merge(self.found[:0])
        length, period = self.found[:, 1] - self.found[:, 0], self.found[:, 2]
        runs = self.found[length >= np.maximum(self.least, 2 * period)]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[str | None], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """Start, end and period of the runs of each text, counted in its words."""
    words, counts = word_hashes(texts, SPACED)
    ends = np.cumsum(counts)
    found = [np.empty((0, 3), np.int64)] * len(texts)
    waiting, size = [], 0
    order = [i for i in np.argsort(counts, kind="stable") if counts[i] >= least]
    for place, i in enumerate(order):
        waiting.append(i)
        size += counts[i] + 1
        if size < _STREAM_WORDS and place < len(order) - 1:
            continue
        # ends of texts: hashes of their own, unlike those of words and each other
        marks = mixed(np.arange(1, len(waiting) + 1, dtype=np.uint64) << np.uint64(40))
        catcher = SquareCatcher(size, int(counts[i]), least)
        catcher.append(np.concatenate([part for j, mark in zip(waiting, marks) for part in (words[ends[j] - counts[j] : ends[j]], [mark])]))
        runs = catcher.runs()
        bounds = np.cumsum(counts[waiting] + 1)
        cuts = np.searchsorted(runs[:, 0], bounds)
        for j, first, last, end in zip(waiting, [0, *cuts], cuts, bounds):
            found[j] = runs[first:last] - [end - counts[j] - 1, end - counts[j] - 1, 0]
        waiting, size = [], 0
    return found


def _collapsed(text: str, runs: np.ndarray) -> str:
    """``text`` with the first period alone of each run, its words separated by single spaces."""
    words = text.encode("utf-8", "replace").split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``, from its whole ``text``.

    ``runs`` has the start, length and period in words of every stretch of
    ``least_words`` (12 or more) and two periods or more, by start and then
    period.  ``collapsed`` is the text with only the first period of each, its
    words separated by single spaces.  Words are what ASCII white space
    separates.  A NULL text has no words, no runs and a NULL ``collapsed``.  Rows
    may repeat a ``doc_id`` or lack it; each stands for itself.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words are not found")

    def find(texts: list[str | None]) -> tuple[list, ...]:
        found = text_runs(texts, least_words)
        return (
            [len((t or "").encode("utf-8", "replace").split()) for t in texts],
            [[{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()] for runs in found],
            [None if t is None else _collapsed(t, runs) for t, runs in zip(texts, found)],
        )

    added = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return add_computed(docs, ["doc_id"], ["text"], find, added)
