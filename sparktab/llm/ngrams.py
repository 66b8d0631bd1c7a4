"""Hashed character n-grams of Arrow text columns, computed for a chunk of rows at once.

Characters are folded first: letters to lower case, every run of other
characters to one space.  So case, punctuation and decoration between words
do not matter, and a word's ends are visible to the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sparktab.llm.arrays import chunks, text_bytes

_SPACE = 32
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D)


def _folding() -> np.ndarray:
    """For each character of the basic plane its folded form; the last entry stands for all beyond it."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else _SPACE for c in range(65535)] + [65535], np.uint16)


_FOLD = _folding()


def folded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of rows of UTF-8 bytes, and where each row starts in them."""
    firsts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[starts]
    text = data.tobytes().decode("utf-8", "replace")
    if len(text) != firsts[-1]:  # bytes that aren't UTF-8: decode row by row, so that rows stay apart
        rows = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[:-1], starts[1:])]
        text, firsts = "".join(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    chars = _FOLD[np.minimum(points, 65535)]
    keep = chars != _SPACE
    keep[1:] |= keep[:-1].copy()
    inner = firsts[:-1][firsts[:-1] < len(keep)]
    keep[inner] = True
    return chars[keep], np.concatenate(([0], np.cumsum(keep)))[firsts]


def hashed(chars: np.ndarray, starts: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character.

    Buckets are below ``2**bits``; that number itself marks characters too
    near to their row's end to start an n-gram.
    """
    wide = np.concatenate((chars, np.zeros(size, chars.dtype))).astype(np.uint32)
    mixed = np.zeros(len(chars), np.uint32)
    for i in range(size):
        mixed += wide[i:i + len(chars)] * np.uint32(_MULTIPLIERS[i])
        mixed ^= mixed >> np.uint32(15)
    buckets = ((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - bits)).astype(np.intp)
    for back in range(1, size):
        at = starts[1:] - back
        buckets[at[at >= starts[:-1]]] = 1 << bits
    return buckets


def hashed_rows(column: pa.Array, size: int, bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of a column's rows: first row, row after the last, buckets, each row's start in them."""
    data, starts = text_bytes(column)
    for first, end in chunks(starts):
        chars, own = folded(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
        yield first, end, hashed(chars, own, size, bits), own


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each row's values; an empty row has sum zero."""
    sums = np.zeros(len(starts) - 1, np.float64)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        sums[full] = np.add.reduceat(values, starts[full])
    return sums
