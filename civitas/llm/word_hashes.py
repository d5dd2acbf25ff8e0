"""Words of whole batches of texts as arrays of hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes worked on at a time.  Longer texts are cut between words, so only a longer word makes a longer piece.
PIECE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


@dataclass
class Words:
    """Words of consecutive rows: hashes, byte positions from the first row on, and where each row begins."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # number of the first word of each row, and of all words at the end
    row_bytes: np.ndarray  # position of the first byte of each row


def _hash_piece(data: np.ndarray, lower: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chars = lower[data]
    inside = np.concatenate(([False], chars != 0, [False]))
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word ends where its text does, even if the next text goes on with a word.
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    starts[touching] = ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    # Differences of running sums of value / base**position, scaled back to the word's end.
    n = len(data) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[chars] * _power_table(pow(_BASE, -1, 1 << 64), n)[: n - 1])))
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE, n)[ends]), starts, ends


def batch_words(column: pa.Array, lower: np.ndarray) -> Iterator[Words]:
    """Words of a column of texts, several rows at a time; null texts have none.

    ``lower`` maps each byte to the one that words are compared by, and separators to 0.
    """
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        begin, end = int(offsets[row]), int(offsets[stop])
        parts, at = [], begin
        while at < end or not parts:
            until = min(end, at + PIECE_BYTES)
            while until < end and lower[data[until]]:  # a long text is cut at a separator only
                until += 1
            cuts = offsets[row + 1 : stop] - at if until == end and at == begin else np.zeros(0, np.int64)
            hashes, starts, ends = _hash_piece(data[at:until], lower, cuts)
            parts.append((hashes, starts + at, ends + at))
            at = max(until, at + 1)
        hashes, starts, ends = (np.concatenate(p) for p in zip(*parts, strict=True))
        bounds = np.append(np.searchsorted(starts, offsets[row:stop]), len(starts))
        yield Words(row, hashes, starts - begin, ends - begin, bounds, offsets[row:stop] - begin)
        row = stop


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each row, and the number of the first one of each row.

    A row with fewer words, but not none, has its whole sequence as the one run.
    """
    counts = np.diff(words.rows)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.repeat(words.rows[:-1] - first[:-1], runs) + np.arange(first[-1])
    last = np.repeat(words.rows[1:], runs)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_BASE) + np.where(at + i < last, padded[at + i], np.uint64(0)) + np.uint64(1))
    return out, first
