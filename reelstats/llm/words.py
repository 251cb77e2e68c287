"""Words of a text and 64-bit names for them and for runs of them, on numpy arrays.

Every function takes one document at a time, so memory is bounded by the longest text.
Names depend only on the bytes they name: equal words, and equal runs of words, have
equal names in every task and on every machine.
"""

from __future__ import annotations

import numpy as np

#: Bytes of words made of digits, letters and anything outside ASCII.
ALPHANUMERIC = np.array([48 <= b < 58 or 97 <= b < 123 or 65 <= b < 91 or b >= 128 for b in range(256)])
#: Bytes of words separated by white space alone.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_K1, _K2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> _SHIFT)) * _K1
    x = (x ^ (x >> _SHIFT)) * _K2
    return x ^ (x >> _SHIFT)


def bounds(data: bytes, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word, as byte positions."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = letters[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def names(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each of the given byte ranges, read eight bytes at a time."""
    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    out = lengths.astype(np.uint64)
    at, live = 0, np.arange(len(starts))
    while len(live):
        left = lengths[live] - at
        out[live] = mix(out[live] * _K2 + (eight[starts[live] + at] & _MASKS[np.minimum(left, 8)]))
        at += 8
        live = live[left > 8]
    return out


def word_names(text: str | None, letters: np.ndarray, lower: bool = True) -> np.ndarray:
    """Names of the words of a text, in order; lower also maps A-Z to a-z. None has no words."""
    data = (text or "").encode("utf-8", "replace")
    data = data.lower() if lower else data
    return names(data, *bounds(data, letters))


def runs(symbols: np.ndarray, n: int) -> np.ndarray:
    """Names of all runs of n consecutive symbols, put together from runs of powers of two."""
    count = len(symbols) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done, power, size = np.full(count, n, dtype=np.uint64), 0, symbols, 1
    while True:
        if n & size:
            out = mix(out * _K1 + power[done : done + count])
            done += size
        if done == n:
            return out
        power = mix(power[:-size] * _K2 + power[size:])
        size *= 2
