"""Word spans and word-window hashes of whole Arrow batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything here works on NumPy arrays over the UTF-8
bytes of many texts at once, so a text costs a few vector operations, never a
Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled together, in bytes; one longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Spans hashed together.
SPANS = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(max(n, 1), base, np.uint64))])[:n]


def span_hashes(data: np.ndarray, length: np.ndarray, seed: int = 0, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each of the spans of `length` bytes that make up `data`; none is empty."""
    table = np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    powers = _powers(0x9E3779B97F4A7C15, int(length.max()))
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
    sums = np.empty(len(length), np.uint64)
    for at in range(0, len(length), SPANS):  # a few at a time: each byte takes 32 while it is worked on
        begin, end = ends[at : at + SPANS + 1][:-1], ends[at : at + SPANS + 1][-1]
        own = data[begin[0] : end]
        begin = begin - begin[0]
        place = np.arange(len(own)) - np.repeat(begin, length[at : at + SPANS])
        sums[at : at + SPANS] = np.add.reduceat(table[own] * powers[place], begin)
    return mix(sums)


class Words:
    """Words of the texts in `column`; text `i` has words first[i] to first[i + 1].

    The bytes in `stops` separate words too.
    """

    def __init__(self, column: pa.Array, stops: bytes = b"") -> None:
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        body = column.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        blank = ((self.data - np.uint8(9)) < 5) | (self.data == 32)
        if stops:
            blank |= np.isin(self.data, list(stops))
        self.solid = ~blank
        begins, ends = self.solid.copy(), self.solid.copy()
        begins[1:] &= blank[:-1]
        ends[:-1] &= blank[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        begins[heads], ends[tails] = self.solid[heads], self.solid[tails]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def hashes(self, seed: int = 0, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with fold_case, A-Z count as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        return span_hashes(self.data[self.solid], self.end - self.start, seed, fold_case)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the `size` words from each word on, and which of these windows lie in one text."""
        n = len(hashes)
        inside = np.zeros(n, bool)
        if n < size:
            return np.zeros(n, np.uint64), inside
        inside[: n - size + 1] = True
        for back in range(1, size):  # the last size - 1 words of each text begin no window
            at = self.first[1:] - back
            inside[at[at >= self.first[:-1]]] = False
        base = 0xD1342543DE82EF95
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, n), dtype=np.uint64)])
        out = np.zeros(n, np.uint64)
        out[: n - size + 1] = (sums[size:] - sums[:-size]) * _powers(pow(base, -1, 1 << 64), n - size + 1)
        return mix(out), inside

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def slices(batch: pa.RecordBatch, text: str = "text", lead: str = "", room: int = SLICE_BYTES, stops: bytes = b"") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut a batch into runs of about `room` bytes of text, each with its words.

    `lead` is put before every text, such as blanks that keep letter n-grams from
    reaching into the text before.
    """
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        done = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, done + room, "right")))
        part = batch.slice(begin, end - begin)
        column = pc.fill_null(part[text], "")
        yield part, Words(pc.binary_join_element_wise(lead, column, "") if lead else column, stops)
        begin = end


def slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum (`pick`) of each `size` neighbours, in time independent of `size`."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    worst = np.uint64(0) if pick is np.maximum else np.uint64(0xFFFFFFFFFFFFFFFF)
    blocks = np.concatenate([values, np.full(-len(values) % size, worst, np.uint64)]).reshape(-1, size)
    up = pick.accumulate(blocks, axis=1).ravel()
    down = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(down[:n], up[size - 1 : size - 1 + n])
