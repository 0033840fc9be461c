"""Hashes of runs of words, over many texts at once."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE = np.random.default_rng(2).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Bytes hashed at a time; the arrays over them take about 50 times as much memory.
_SLICE = 1 << 20


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _slices(data: bytes) -> list[bytes]:
    """``data`` cut at spaces into parts of about ``_SLICE`` bytes; a longer word stays whole."""
    parts, at = [], 0
    while len(data) - at > _SLICE:
        cut = data.find(b" ", at + _SLICE)
        if cut < 0:
            break
        parts.append(data[at:cut])
        at = cut
    return [*parts, data[at:]]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all ``texts``, and how many words each text has.

    Words are what ASCII white space separates.
    """
    hashes, places, base = [], [], 0
    for part in _slices(b" ".join(texts)):
        data = np.frombuffer(part, np.uint8)
        space = _IS_SPACE[data]
        starts = np.flatnonzero(~space & np.append(True, space[:-1])[: len(space)])
        if len(starts):
            lengths = np.diff(np.append(starts, len(data)))
            place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
            values = _BYTE[data[starts[0] :]] * _powers(_FACTOR, int(lengths.max()))[place]
            values[space[starts[0] :]] = 0
            hashes.append(_mixed(np.add.reduceat(values, starts - starts[0])))
            places.append(starts + base)
        base += len(part)
    ends = np.cumsum([len(text) + 1 for text in texts])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(places), ends), prepend=0)


class RunHashes:
    """The hash of any run of ``values``, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(values * _powers(_FACTOR, len(values)), dtype=np.uint64))
        self.back = _powers(_INVERSE, len(values) + 1)

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.back[start])
