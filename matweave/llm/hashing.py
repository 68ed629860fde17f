"""Hashes of all words of a batch of texts at once."""

from __future__ import annotations

import numpy as np

#: Texts are hashed in slices of about this many bytes.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(SLICE, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(SLICE, pow(_BASE, -1, 1 << 64), np.uint64))


def byte_codes(separators: bytes, lower: bool = False) -> np.ndarray:
    """A random 64-bit code for each byte value; separators have the code zero."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], codes: np.ndarray, starts: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and each text's number of words.

    Words are runs of bytes whose code isn't zero.  For each length in ``starts``, a further row has the hashes
    of the words' first bytes, or 0 for shorter words.
    """
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    values = codes[data]
    values[ends - 1] = 0
    found, places, start = [np.empty((1 + len(starts), 0), np.uint64)], [np.empty((2, 0), np.int64)], 0
    while start < len(data):
        stop = min(start + SLICE - 1, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(values[max(start, stop - 65536) : stop] == 0)
            stop = max(start, stop - 65536) + int(gaps[-1]) + 1 if len(gaps) else stop
        part = values[start:stop]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], part != 0, [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _POWERS[: len(part)])])
        own = [(sums[last] - sums[first]) * _INVERSES[first]]
        for n in starts:
            begun = mixed_bits((sums[np.minimum(first + n, last)] - sums[first]) * _INVERSES[first] + np.uint64(n))
            own.append(np.where(last - first >= n, begun, np.uint64(0)))
        found.append(np.stack(own))
        places.append(np.stack([first, last]) + start)
        start = stop
    hashes, (first, last) = np.concatenate(found, axis=1), np.concatenate(places, axis=1)
    # Only the parts of a word that a slice's end has cut touch; they are joined again.
    cut = np.flatnonzero(first[1:] == last[:-1]) + 1
    if len(cut):
        heads = np.arange(len(first))
        heads[cut] = 0
        heads = np.maximum.accumulate(heads)[cut]
        shifts = np.array([pow(_BASE, int(n), 1 << 64) for n in first[cut] - first[heads]], np.uint64)
        np.add.at(hashes[0], heads, hashes[0, cut] * shifts)
        hashes, first = np.delete(hashes, cut, axis=1), np.delete(first, cut)
    hashes[0] = mixed_bits(hashes[0])
    counts = np.diff(np.searchsorted(first, np.concatenate([[0], ends])))
    return hashes if starts else hashes[0], counts
