"""Words of whole texts as arrays, for use inside tasks.

A batch of texts is taken apart a few megabytes at a time with numpy: one
entry per word, with its row, its place in the bytes and a 64-bit hash.  A text
is never split, but a long one is worked through in blocks, so it takes about
six times its size besides its words' users.
Letters A-Z count as a-z.  In UTF-8 every byte of a character beyond ASCII is
above 0x7F, so both word rules can be applied to bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 1 << 16  # taken at once within a text, however long it is
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_byte = np.arange(256)
#: Letters, digits and everything beyond ASCII.
PLAIN = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x41) & (_byte <= 0x5A)) | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80)
#: Everything but ASCII white space.
SPACED = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))


@dataclass
class Words:
    first: int  # row of the batch at which this part begins
    rows: int
    data: np.ndarray  # the texts' bytes, folded to lower case
    row: np.ndarray  # of each word, from 0 within this part
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text_start: np.ndarray  # where each row's text begins; one more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    @property
    def offsets(self) -> np.ndarray:
        """The number of the first word of each row; one more at the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    def text(self, a: int, b: int) -> str:
        """Words a to b - 1, joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[a:b], self.end[a:b])).decode("utf-8", "replace")


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


POWER, INVERSE = _powers(STEP), _powers(pow(STEP, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parts(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, text starts and bytes of runs of rows of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n, buffers = len(column), column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and n else np.zeros(0, np.uint8)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
        yield a, offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]]
        a = b


def _bounds(raw: np.ndarray, kind: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; no word runs from one text into the next."""
    starts, ends, before = [], [], False
    for a in range(0, len(raw), CHUNK_BYTES):
        inside = kind[raw[a : a + CHUNK_BYTES]]
        last = np.concatenate(([before], inside[:-1]))
        start, end = inside & ~last, last & ~inside
        cuts = begins[np.searchsorted(begins, a) : np.searchsorted(begins, a + len(inside))] - a
        start[cuts], end[cuts] = inside[cuts], last[cuts]
        starts.append((np.flatnonzero(start) + a).astype(np.int32))
        ends.append((np.flatnonzero(end) + a).astype(np.int32))
        before = inside[-1]
    if before:
        ends.append(np.array([len(raw)], np.int32))
    none = [np.zeros(0, np.int32)]
    return np.concatenate(starts or none), np.concatenate(ends or none)


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWER[: len(data)])))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, a = np.empty(len(start), np.uint64), 0
    while a < len(start):
        low = int(start[a])
        b = int(np.searchsorted(end, low + BLOCK_BYTES, side="right"))
        if b > a:
            total = _sums(data[low : end[b - 1]])
            s = start[a:b] - low
            out[a:b] = (total[end[a:b] - low] - total[s]) * INVERSE[s]
        else:  # one word longer than a block
            b, whole = a + 1, 0
            for i in range(low, int(end[a]), BLOCK_BYTES):
                whole += int(_sums(data[i : min(i + BLOCK_BYTES, int(end[a]))])[-1]) * pow(STEP, i - low, 1 << 64)
            out[a] = whole % (1 << 64)
        a = b
    return mixed(out)


def words(column: pa.Array, kind: np.ndarray = PLAIN, limit: int = CHUNK_BYTES) -> Iterator[Words]:
    for first, begins, raw in parts(column, limit):
        data = FOLD[raw]
        start, end = _bounds(raw, kind, begins)
        rows = len(begins) - 1
        row = np.repeat(np.arange(rows, dtype=np.int32), np.diff(np.searchsorted(start, begins)))
        yield Words(first, rows, data, row, start, end, _hashes(data, start, end), begins)


def phrase_hash(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each word with the k - 1 after it, k words in their order."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n] + np.uint64(k)
    for j in range(1, k):
        out = mixed(out * np.uint64(STEP) + hashes[j : j + n])
    return out


def shingles(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word, and hash, of every k consecutive words of one text."""
    found = phrase_hash(w.hash, k)
    at = np.flatnonzero(w.row[: len(found)] == w.row[k - 1 :])
    return at, found[at]


def word_hashes(text: str, kind: np.ndarray = PLAIN) -> np.ndarray:
    return next(words(pa.array([text]), kind)).hash


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)
