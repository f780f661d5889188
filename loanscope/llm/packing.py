"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.tokens import Encoder

#: Tokens of pieces that a task gathers before it packs them.
HELD_TOKENS = 1 << 23


class OpenWindows:
    """Windows by the room left in them: a segment tree over capacities 0 to `length`.

    A leaf counts the open windows of one capacity, an inner node those below it.  The
    tightest window for a piece is the first filled leaf from the piece's length on.
    """

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """The open window with the least room of at least `size`, taken out: (room, window)."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; pieces are placed from the longest to the shortest."""
    window, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, opened = OpenWindows(length), 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        found = tree.take_tightest(size)
        room, window[i] = found or (length, opened)
        opened += found is None
        offset[i] = length - room
        if room > size:
            tree.put(room - size, window[i])
    return window, offset


def _pack(path: str, length: int, end: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, held, tokens
            window, offset = best_fit_decreasing(np.array([len(p[2]) for p in held]), length)
            doc, start, ids, total = zip(*held)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            checks = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            out = pa.RecordBatch.from_arrays(
                [pa.array(doc, kind), pa.array(start, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                 pa.array(checks, pa.int64()), pa.array(total, pa.int64()), pa.array(window + sequence), pa.array(offset)],
                ["doc_id", "start", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(window.max()) + 1
            held, tokens = [], 0
            return out

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), np.int32(end))
                held += [(doc.as_py(), at, ids[at : at + length], len(ids)) for at in range(0, len(ids), length)]
                tokens += len(ids)
                if tokens >= HELD_TOKENS:
                    yield packed()
        if held:
            yield packed()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Pack the tokens of docs (doc_id, text) into sequences of at most `length` tokens.

    `tokenizer` is the path of a byte-level BPE vocabulary as ranks, readable on every
    executor.  The token `end` closes each document, also an empty or null text.  A longer
    document is first cut into full windows; what is left of it is packed with the other
    pieces by best fit, the longest first.  Returns one row for each piece: doc_id, start
    (the document's tokens before it), ids, ids_crc32
    (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (its place
    in the sequence).  Each task packs its own documents, so nothing is shuffled and one
    sequence at most of each task's share stays much shorter than `length`.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _pack(tokenizer, length, end),
        f"doc_id {kind}, start long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document in the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select(
        "doc_id", "start", F.size("ids").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
