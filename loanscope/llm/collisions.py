"""Near duplicates through an inverted index of signature coordinates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.components import connected_components
from loanscope.llm.near_duplicates import banded_tiles, shingle_sets
from loanscope.llm.shared import stored
from loanscope.llm.words import slices

#: Coordinates of a min-hash signature, and how many must agree.  Texts at a similarity of 0.8
#: agree in 51 on average, and in fewer than 36 about four times in a million.
COORDINATES, MATCHES = 64, 36


def _sign(size: int):
    """Size and digest of each text's shingle set, and its signature: one code for each coordinate and its value."""
    flip, spread = np.random.default_rng(11).integers(0, 1 << 63, (2, COORDINATES), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in slices(batch):
                sets = shingle_sets(words, size)
                counts = np.array([len(s) for s in sets])
                filled = np.flatnonzero(counts)
                codes = np.zeros((part.num_rows, COORDINATES), np.uint64)
                if len(filled):
                    every, begin = np.concatenate(sets), (np.cumsum(counts) - counts)[filled]
                    for k in range(COORDINATES):
                        least = np.minimum.reduceat((every ^ flip[k]) * spread[k], begin)
                        codes[filled, k] = (least ^ np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * COORDINATES
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts.astype(np.int64)), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(ends, codes.view(np.int64).ravel())],
                    ["doc_id", "n_shingles", "digest", "codes"],
                )

    return sign


def prefixes(signed: DataFrame) -> DataFrame:
    """(doc_id, post): the codes under which each document is posted.

    Codes that no other document has can't match.  Two documents that agree in MATCHES codes
    also agree in one of each one's rarest codes, if all but MATCHES - 1 of its shared codes
    count; so frequent codes get few posts, and most documents none.
    """
    codes = signed.select("doc_id", F.explode("codes").alias("code"))
    shared = codes.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").withColumn("again", F.hash("code"))
    counted = codes.withColumn("again", F.hash("code")).join(shared, ["code", "again"])
    ordered = counted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "code"))).alias("codes"))
    rarest = F.slice("codes", 1, F.size("codes") - MATCHES + 1)
    return ordered.where(F.size("codes") >= MATCHES).select("doc_id", F.explode(rarest["code"]).alias("post"))


def spread(n: int, alike) -> Iterator[tuple[int, int]]:
    """Pairs that suffice to join whatever `alike` links among n items.

    alike(i, rest) tells which of the items `rest` item i is linked with.  An item that was
    reached is skipped from then on, so a close group costs little more than its size.
    """
    rest = np.arange(n)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = alike(i, rest)
            yield from ((i, j) for j in rest[hit])
            reached.extend(rest[hit])
            rest = rest[~hit]


def linked_marks(near):
    """Links within tiles of rows (tile, doc_id, mark), which come sorted by tile.

    Marks are binary, of equal length; near(x, y) tells which rows of x, as arrays of bytes,
    are close to y.  The last tile of a batch waits for the next batch, which may go on with it.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch.select(["tile", "doc_id", "mark"]))
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            tile, ids = table["tile"].to_numpy(), table["doc_id"].to_numpy()
            end = len(tile) if batch is None else int(np.argmax(tile == tile[-1]))
            held = table.slice(end).to_batches()
            if not end:
                continue
            tile, ids = tile[:end], ids[:end]
            marks = np.frombuffer(b"".join(table["mark"][:end].to_pylist()), np.uint8).reshape(end, -1)
            begin = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
            size = np.diff(np.append(begin, end))
            first = np.repeat(begin, size)
            close = near(marks, marks[first])  # most groups are done after one look
            star = np.flatnonzero(close & (np.arange(end) != first))
            a, b = [ids[star]], [ids[first[star]]]
            for at in np.flatnonzero(np.add.reduceat(~close, begin) > 0):
                own = slice(begin[at], begin[at] + size[at])
                some = marks[own]
                pairs = np.array(list(spread(len(some), lambda i, rest: near(some[rest], some[i]))), np.int64).reshape(-1, 2)
                a.append(ids[own][pairs[:, 0]])
                b.append(ids[own][pairs[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return links


def _agree(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether signatures agree in enough coordinates."""
    return (x == y).sum(axis=1) >= MATCHES


def _exact_links(size: int, percent: int):
    """Links of a tile by full shingle sets."""

    def links(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [s for batch in table.combine_chunks().to_batches() for _, w in slices(batch) for s in shingle_sets(w, size)]
        counts = np.array([len(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(codes, np.cumsum(counts)[:-1])
        marked = np.zeros(len(distinct), bool)

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            low, high = np.minimum(counts[rest], counts[i]), np.maximum(counts[rest], counts[i])
            hit = low * 100 >= high * percent
            some = rest[hit]
            if len(some):
                marked[own[i]] = True
                shared = np.add.reduceat(marked[np.concatenate([own[j] for j in some])], np.cumsum(counts[some]) - counts[some], dtype=np.int64)
                marked[own[i]] = False
                hit[hit] = shared * 100 >= percent * (counts[some] + counts[i] - shared)
            return hit

        pairs = np.array(list(spread(len(ids), alike)), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ids[pairs[:, 0]], pa.int64()), "b": pa.array(ids[pairs[:, 1]], pa.int64())})

    return links


def collision_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` hundredths (80 or more).

    docs needs doc_id (an integer) and text.  Returns, for each row, doc_id, n_shingles
    (distinct shingles), component_id (the least doc_id reachable through links, its own
    without any) and kept (whether that is its own).  Null texts and texts without words have
    no shingles and no links.  Rows that share a doc_id count as one document; a null doc_id
    has no links and a null component_id, and is kept.  Other columns are not read.

    Each document is posted under its rarest signature coordinates.  Where documents meet,
    the coordinates in which they agree are counted; those that agree in MATCHES form pools,
    in which full shingle sets are compared.  Both steps cut large groups into tiles.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        docs.select("doc_id", "text").mapInArrow(_sign(shingle_words), f"doc_id {kind}, n_shingles long, digest binary, codes array<long>"),
        "signed",
    )
    sets = signed.where("n_shingles > 0 and doc_id is not null")
    equal = stored(sets.groupBy("digest").agg(F.min("doc_id").alias("lead")), "equal")
    leads = sets.join(equal, (sets["doc_id"] == equal["lead"]) & (sets["digest"] == equal["digest"]), "left_semi")
    posts = stored(prefixes(leads), "posts")
    # A byte of each coordinate is enough to count by: chance adds a match in four signatures.
    signature = F.unhex(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(F.shiftrightunsigned(c, 56)), 2, "0")), ""))
    marks = leads.join(posts.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.col("n_shingles").alias("size"), signature.alias("mark")
    )
    marks = stored(marks, "marks")
    met = banded_tiles(posts.withColumnRenamed("post", "pool").join(marks, "doc_id"), percent, keep=("mark",))
    met = met.withColumn("tile", F.xxhash64("tile")).repartition("tile").sortWithinPartitions("tile")
    near = met.select("tile", "doc_id", "mark").mapInArrow(linked_marks(_agree), "a long, b long")
    pools = connected_components(near)
    members = marks.join(pools, F.col("doc_id") == F.col("node")).select("doc_id", "size", F.col("component").alias("pool"))
    tiles = stored(banded_tiles(members, percent).select("doc_id", "tile"), "tiles")
    links = docs.select("doc_id", "text").join(tiles.hint("merge"), "doc_id").groupBy("tile").applyInArrow(
        _exact_links(shingle_words, percent), "a long, b long"
    )
    # Texts under one doc_id, and equal sets under several, join what their links join.
    twins = sets.select("doc_id", "digest", F.hash("digest").alias("again")).join(
        equal.withColumn("again", F.hash("digest")), ["digest", "again"]
    )
    groups = connected_components(links.unionByName(twins.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))))
    return signed.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"),
    )


def documents_by_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, found through signature coordinates."""
    return collision_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
