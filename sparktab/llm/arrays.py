"""NumPy views of Arrow batches: raw text bytes, their words, and rows grouped by a sorted key."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary or string column in one array, and where each row starts (one more than rows).

    A null row is empty.
    """
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def chunks(starts: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) that hold about ``most_bytes`` bytes each, one row at least."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most_bytes, "right")) - 1)
        yield row, min(end, rows)
        row = end


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words of rows of text: runs of ASCII letters, digits and bytes beyond ASCII, A-Z lower-cased."""

    text: np.ndarray  # the lower-cased bytes and eight zeros
    firsts: np.ndarray  # where each word starts in them
    lengths: np.ndarray
    rows: np.ndarray  # the first word of each row; one more than rows

    def eight_bytes(self, at: np.ndarray) -> np.ndarray:
        """Up to eight bytes of each word from the given places on, as numbers."""
        return np.ndarray((len(self.text) - 7,), "<u8", self.text.data, 0, (1,))[at] & _FIRST_BYTES[np.minimum(self.lengths, 8)]


def split_words(data: np.ndarray, starts: np.ndarray) -> Words:
    """Words of rows of UTF-8 bytes; a word never goes on into the next row."""
    text = np.append(_LOWER[data], np.zeros(8, np.uint8))
    inside = _IN_WORD[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # starts and ends of words in turn
    if inside[0]:
        edges = np.concatenate(([0], edges))
    fresh = np.unique(starts[(starts > 0) & (starts < len(data))])
    cut = fresh[inside[fresh] & inside[fresh - 1]]  # a row starts in the middle of a run
    if len(cut):
        edges = np.sort(np.concatenate((edges, cut, cut)), kind="stable")
    firsts = edges[::2].copy()
    return Words(text, firsts, edges[1::2] - firsts, np.searchsorted(firsts, starts))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of batches sorted by the first column, cut so that no group is split."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        cut = int(np.searchsorted(columns[0], columns[0][-1], "left"))
        if cut:
            yield tuple(c[:cut] for c in columns)
        held = [c[cut:] for c in columns]
    if held is not None:
        yield tuple(held)
