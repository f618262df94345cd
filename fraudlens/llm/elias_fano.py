"""Elias-Fano coded monotone sequences, read in place by whole arrays of positions."""

from __future__ import annotations

import numpy as np

_SIX = [np.uint64(1 << k) for k in (5, 4, 3, 2, 1, 0)]


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Code ascending non-negative integers: low bytes as they are, the rest as gaps in a bit vector.

    Value ``i`` has its one-bit at place ``(value >> 8 * width) + i``. ``ones``
    counts the one-bits before each 64-bit word.
    """
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = 0
    while n and top >> (8 * width) > 2 * n:
        width += 1
    values = values.astype(np.uint64)
    places = (values >> np.uint64(8 * width)).astype(np.int64) + np.arange(n)
    bits = np.zeros(((int(places[-1]) if n else 0) // 64 + 1) * 64, np.uint8)
    bits[places] = 1
    upper = np.packbits(bits, bitorder="little").view(np.uint64)
    ones = np.cumsum(np.bitwise_count(upper), dtype=np.uint32)
    low = values.view(np.uint8).reshape(-1, 8)[:, :width]
    return {"low": np.ascontiguousarray(low), "upper": upper, "ones": ones}


def decode(coded: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at some positions."""
    low, upper, ones = coded["low"], coded["upper"], coded["ones"]
    word = np.searchsorted(ones, at, side="right")
    bits = upper[word]
    left = at - np.where(word > 0, ones[np.maximum(word, 1) - 1], 0)
    place = np.zeros(len(at), np.uint64)
    for step in _SIX:  # halve the word until only the wanted one-bit is left
        half = np.bitwise_count((bits >> place) & ((np.uint64(1) << step) - np.uint64(1))).astype(np.int64)
        over = half <= left
        left = np.where(over, left - half, left)
        place = np.where(over, place + step, place)
    out = word * 64 + place.astype(np.int64) - at
    for k in range(low.shape[1] - 1, -1, -1):
        out = (out << 8) | low[at, k]
    return out
