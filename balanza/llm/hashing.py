"""Rolling 64-bit hashes of word and byte windows, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = max(n, 1 << 21)
        _POWERS[base] = tuple(np.r_[np.uint64(1), np.full(size, b % 2**64, np.uint64)].cumprod(dtype=np.uint64)
                              for b in (base, pow(base, -1, 2**64)))
    up, down = _POWERS[base]
    return up[:n], down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of them is even."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        up, self.down = _powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window at each place where a whole one begins."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def byte_rolling(data: np.ndarray) -> Rolling:
    return Rolling(_BYTES[data], _BASES[0])


def words(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes that are not ``white``), and its text's row."""
    gap = white[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(~gap & (edge[:-1] | np.r_[True, gap[:-1]][:len(data)]))
    end = np.flatnonzero(~gap & (edge[1:] | np.r_[gap[1:], True][:len(data)])) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_rolling(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Rolling:
    return Rolling(byte_rolling(data).spans(start, end), _BASES[1])


def chosen_places(keys: np.ndarray, span: int) -> np.ndarray:
    """Places whose key is the smallest of some ``span`` neighbours.

    Equal stretches of two texts choose equal places, and no stretch of ``span`` keys is without one.
    """
    if len(keys) < span:
        return np.zeros(len(keys), bool)

    def slide(x, pick):
        width = 1
        while width < span:
            step = min(width, span - width)
            x = pick(x[:-step], x[step:])
            width += step
        return x

    least = slide(keys, np.minimum)
    pad = np.zeros(span - 1, keys.dtype)
    return slide(np.r_[pad, least, pad], np.maximum) == keys


def covered(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in start-before .. start+after-1 for one of the starts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, size), -1)
    return change[:-1].cumsum() > 0


def lookup(keys: np.ndarray, rows: np.ndarray, known: np.ndarray, known_rows: np.ndarray) -> np.ndarray:
    """For each (key, row) pair the index of the equal known pair, or -1."""
    if not len(known) or not len(keys):
        return np.full(len(keys), -1)
    salt = np.uint64(0x632BE59BD9B4E019)
    have = known ^ known_rows.astype(np.uint64) * salt
    order = np.argsort(have)
    have = have[order]
    want = keys ^ rows.astype(np.uint64) * salt
    at = np.minimum(np.searchsorted(have, want), len(have) - 1)
    return np.where(have[at] == want, order[at], -1)


def member(keys: np.ndarray, rows: np.ndarray, known: np.ndarray, known_rows: np.ndarray) -> np.ndarray:
    """Which (key, row) pairs are among the known ones."""
    return lookup(keys, rows, known, known_rows) >= 0
