"""Anchors: places in a text that depend only on the bytes around them.

Of the grams in every window of bytes the one with the smallest hash is the window's anchor.
Equal windows have equal anchors wherever they stand, so suffixes need to be compared at
anchors alone instead of at every byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

GRAM = 32
_FACTOR = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64(0xFFFFFFFF)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes, by doubling the length covered."""
    result, covered = None, 0
    power, factor = _BYTE[data], _FACTOR
    size = 1
    while True:
        if length & size:
            if result is None:
                result = power
            else:
                n = len(data) - covered - size + 1
                result = result[:n] * np.uint64(factor) + power[covered : covered + n]
            covered += size
        if covered == length:
            break
        power = power[:-size] * np.uint64(factor) + power[size:]
        factor = factor * factor % (1 << 64)
        size *= 2
    return (result ^ (result >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def smallest_in_runs(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass
class Segments:
    """Runs of windows that share an anchor, over several texts."""

    text: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def segments(texts: list[bytes], window: int) -> Segments:
    """Segments of all texts with at least ``window`` bytes; ``start`` counts from the text's first byte."""
    owners = [i for i, text in enumerate(texts) if len(text) >= window]
    raw = b"".join([texts[i] for i in owners])
    if not raw:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none, none)
    data = np.frombuffer(raw, np.uint8)
    ends = np.cumsum([len(texts[i]) for i in owners])
    begins = np.concatenate([[0], ends[:-1]])
    hashes = rolling_hashes(data, GRAM)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (smallest_in_runs(ranked, window - GRAM + 1) & _PLACE).astype(np.int64)
    change = np.append(True, anchors[1:] != anchors[:-1])
    change[begins[begins < len(change)]] = True
    starts = np.flatnonzero(change)
    owner = np.searchsorted(ends, starts, "right")
    last = ends[owner] - window + 1
    inside = starts < last
    stops = np.minimum(np.append(starts[1:], len(change)), last)
    starts, stops, owner = starts[inside], stops[inside], owner[inside]
    view = memoryview(raw)
    digest = xxhash.xxh3_64_intdigest
    content = np.fromiter(
        (digest(view[a : b + window - 1]) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(starts)
    )
    return Segments(
        np.array(owners)[owner],
        hashes[anchors[starts]].view(np.int64),
        content.view(np.int64),
        starts - begins[owner],
        stops - starts,
    )
