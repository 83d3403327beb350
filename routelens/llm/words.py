"""Words of a text, as UTF-8 bytes.

A word is a run of ASCII digits, ASCII letters and all characters beyond ASCII;
A-Z count as a-z.  Every byte of a multi-byte character is 0x80 or more, so
the rule holds byte by byte and bytes methods do the work at C speed.
"""

from __future__ import annotations

import numpy as np

_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def split_words(text: str | None) -> list[bytes]:
    """The words of one text in order; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_TABLE).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * _ODD
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    p = np.full(n, base, dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of `text`, whose words are joined by single blanks.

    Prefix sums of byte * base**position give every word's polynomial hash
    without a Python object per word; the inverse power moves it to position 0.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    blanks = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], blanks + 1))
    ends = np.concatenate((blanks, [len(raw)]))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * _powers(_BASE, len(raw)), dtype=np.uint64, out=total[1:])
    back = _powers(pow(_BASE, -1, 2**64), len(raw))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
