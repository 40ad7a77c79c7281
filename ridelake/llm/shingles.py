"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
#: Lower-case form of each byte that belongs to a word: digits, letters and all bytes of non-ASCII characters.
_FOLDED = np.where(
    (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)),
    _BYTES,
    np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, 0),
).astype(np.uint64)
#: Bytes of words that white space alone separates: as they are, and with A-Z in lower case.
SPACED = np.where((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)), 0, _BYTES + 1).astype(np.uint64)
SPACED_FOLDED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), SPACED + np.uint64(0x20), SPACED)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 17


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < length:
            cls.up, cls.down = _powers(_BASE, length), _powers(_UNBASE, length)
        return cls.up[:length], cls.down


def _chunk_words(texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    folded = letters[data]
    inside = np.concatenate(([False], folded > 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.of(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(folded * up, dtype=np.uint64)))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    endings = folded[ends - 1] + np.uint64(257) * folded[np.maximum(ends - 2, starts)]
    return words, np.diff(np.searchsorted(starts, bounds), prepend=0), endings


def word_endings(texts: list[str | None], letters: np.ndarray = _FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts`` in order, the number of words of each text, and a number for each word's last two bytes.

    ``letters`` gives each byte a number, which is zero for those between words.
    Unless it is given, words are runs of letters, digits and non-ASCII
    characters, with A-Z read as a-z.  A NULL text has no words.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    parts, start, length = [], 0, 0
    for i, text in enumerate(encoded):
        length += len(text)
        if length >= _CHUNK or i == len(encoded) - 1:
            parts.append(_chunk_words(encoded[start : i + 1], letters))
            start, length = i + 1, 0
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def word_hashes(texts: list[str | None], letters: np.ndarray = _FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and numbers of words that ``word_endings`` gives."""
    return word_endings(texts, letters)[:2]


def shingle_hashes(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words, and the number of runs of each text.

    A text of fewer words, but not none, is one run.
    """
    words, counts = word_hashes(texts)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = np.repeat(np.cumsum(counts), runs)
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for step in range(width):
        at = first + step
        hashes = hashes * np.uint64(_BASE) + np.where(at < last, padded[at], np.uint64(0))
    return mixed(hashes), runs
