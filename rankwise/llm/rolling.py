"""Vectorised rolling hashes over Arrow text: words, fixed-length grams and content anchors.

All functions work on whole pieces of an Arrow batch at once. A hash is a polynomial over
64-bit units modulo 2**64, scrambled at the end, so that the hash of any span comes from two
entries of one prefix sum. Equal spans have equal hashes in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Low bits of a packed (hash, position) value that hold the position.
POSITION_BITS = 31
#: Bytes of text handled at once; a longer document is handled whole, on its own.
PIECE_BYTES = 1 << 20

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A fixed random 64-bit unit for each byte value.
BYTE_UNITS = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Prefix:
    """Prefix sums over units that give the hash of any span in constant time."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers(BASE, len(units)), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = powers(BASE_INVERSE, len(self.sums))
        return scramble((self.sums[ends] - self.sums[starts]) * shift[starts])


def text_pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, UTF-8 bytes, byte bounds of the rows) of a text column.

    A null text counts as empty. Pieces hold at most `most` bytes unless one row is longer.
    """
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start byte, end byte) of each word, and the word bounds of the rows.

    Words are runs of bytes other than space and 0x09-0x0D; they never cross rows.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit unit for each word."""
    return Prefix(BYTE_UNITS[data]).spans(starts, ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    low, done = values, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[: len(low) - step], low[step:])
        done += step
    return low


def anchored_runs(prefix: Prefix, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Group the windows of each row by their anchor, the gram of least hash inside the window.

    Windows with equal content have their anchor at the same place, so two rows share a window
    only where they share an anchor. Returns one entry for each run of neighbouring windows
    with one anchor: `row`, `start` of the first and `last` window (units from the row's
    start), `lead` from `start` to the anchor, `anchor` hash and `passage` hash of all that the
    run covers.
    """
    n = len(prefix.sums) - 1
    row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begins = np.arange(max(0, n - window + 1))
    begins = begins[row_of[begins] == row_of[begins + window - 1]]
    if not len(begins):
        none = np.zeros(0, np.int64)
        return {"row": none, "start": none, "last": none, "lead": none, "anchor": none, "passage": none}
    at = np.arange(n - gram + 1)
    place = np.uint64((1 << POSITION_BITS) - 1)
    packed = (prefix.spans(at, at + gram) & ~place) | at.astype(np.uint64)
    anchors = (sliding_min(packed, window - gram + 1)[begins] & place).astype(np.int64)
    breaks = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(begins) != 1)) + 1
    start, last = begins[np.r_[0, breaks]], begins[np.r_[breaks - 1, len(begins) - 1]]
    anchor = anchors[np.r_[0, breaks]]
    row = row_of[start]
    lead = anchor - start
    passage = scramble(prefix.spans(start, last + window) + lead.astype(np.uint64))
    return {
        "row": row, "start": start - bounds[row], "last": last - bounds[row], "lead": lead,
        "anchor": prefix.spans(anchor, anchor + gram).view(np.int64), "passage": passage.view(np.int64),
    }
