"""Exact Jaccard links between texts on word shingles, and the groups that they form."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.components import connected_components
from loanscope.llm.shared import stored
from loanscope.llm.words import Words, slices

#: Min-hash bands and rows in each: two texts at a similarity of 0.8 share no band once in 20 million pairs.
BANDS, ROWS = 32, 4
#: Most texts of one tile, and their shingles; larger groups of candidates are cut into tiles that meet pairwise.
TILE, ROOM = 1024, 2_000_000
#: Bits of the signature of a shingle set.
SIGNATURE_BITS = 1024


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's `size`-word shingles, A-Z folded to a-z.

    A text of fewer words has one shingle, its whole sequence; without words, none.
    """
    hashes = words.hashes(fold_case=True)
    windows, inside = words.windows(hashes, size)
    out = []
    for i in range(len(words.offsets) - 1):
        at = words.of(i)
        n = at.stop - at.start
        if n >= size:
            out.append(np.unique(windows[at][: n - size + 1]))
        elif n:
            digest = hashlib.blake2b(hashes[at].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(digest, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _scan(size: int):
    """Set size, set digest and min-hash bands of each text."""
    draws = np.random.default_rng(7).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in slices(batch):
                sets = shingle_sets(words, size)
                counts = np.array([len(s) for s in sets])
                filled = np.flatnonzero(counts)
                bands = np.zeros((part.num_rows, BANDS), np.uint64)
                if len(filled):
                    every = np.concatenate(sets)
                    begin = (np.cumsum(counts) - counts)[filled]
                    for k in range(BANDS):
                        for r in range(ROWS):
                            flip, spread = draws[:, k * ROWS + r]
                            least = np.minimum.reduceat((every ^ flip) * spread, begin)
                            bands[filled, k] = (bands[filled, k] + least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(counts.astype(np.int64)),
                        pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(part.num_rows + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()
                        ),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return scan


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles hashed to each bit."""
    counts = np.bincount((shingles % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _tile_links(size: int, percent: int):
    """Links within a tile, or between two tiles, that suffice to join what is linked.

    A bit in which two signatures differ needs a shingle that only one text has, so the
    differing bits bound the overlap from above; only pairs within the bound, and not yet
    joined through others, have their sorted shingle arrays intersected.
    """

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        second = table["second"].to_numpy(zero_copy_only=False)
        across = second.any() and not second.all()
        sets = [s for batch in table.combine_chunks().to_batches() for _, w in slices(batch) for s in shingle_sets(w, size)]
        counts = np.array([len(s) for s in sets])
        order = np.argsort(counts, kind="stable")
        ids, second, counts, sets = ids[order], second[order], counts[order], [sets[i] for i in order]
        signatures = np.stack([_signature(s) for s in sets])
        root = np.arange(len(ids))
        found = []
        for i in range(len(ids)):
            last = np.searchsorted(counts, counts[i] * 100 // percent, "right")
            rest = slice(i + 1, last)
            differ = np.bitwise_count(signatures[rest] ^ signatures[i]).sum(axis=1)
            total = counts[rest] + counts[i]
            bound = (total - differ) // 2
            near = (bound * 100 >= percent * (total - bound)) & (root[rest] != root[i])
            if across:
                near &= second[rest] != second[i]
            for j in np.flatnonzero(near) + i + 1:
                if root[j] == root[i]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if shared * 100 >= percent * (counts[i] + counts[j] - shared):
                    found.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        return pa.table(
            {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
        )

    return links


def banded_tiles(members: DataFrame, percent: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, tile, second) and the columns in `keep` for `members` (doc_id, pool, size): each row's tiles.

    A pool of candidates within TILE and ROOM is one tile.  A larger one is banded by set
    size, so that texts similar enough lie in the same or in neighbouring bands; each
    band is dealt into tiles, and tiles of the same or neighbouring bands meet pairwise.
    A row alone in its pool has no tile.
    """
    tiles = F.ceil(F.greatest(F.count("*") / TILE, F.sum("size") / ROOM)).cast("int")
    small = members.groupBy("pool").agg(tiles.alias("n"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    small = small.withColumn("again", F.hash("pool"))
    level = F.floor(F.log("size") / math.log(100 / percent) + 1e-9).cast("int")
    members = members.withColumn("level", level).withColumn("again", F.hash("pool")).join(small, ["pool", "again"])
    single = members.where("n = 1").select(
        "doc_id", *keep, F.struct("pool", *(F.lit(0).alias(c) for c in ("low", "i", "high", "j"))).alias("tile"),
        F.lit(False).alias("second"),
    )
    large = members.where("n > 1").drop("n", "again")
    bands = large.groupBy("pool", "level").agg(tiles.alias("parts"))
    bands = bands.groupBy("pool").agg(F.map_from_entries(F.collect_list(F.struct("level", "parts"))).alias("parts"))
    large = large.withColumn("again", F.hash("pool")).join(bands.withColumn("again", F.hash("pool")), ["pool", "again"])
    own = large.withColumn("slot", F.expr("cast(pmod(xxhash64(doc_id), parts[level]) as int)"))
    meets = F.expr("""
        concat(
          transform(sequence(0, parts[level] - 1), j -> struct(
            struct(pool, level as low, least(slot, j) as i, level as high, greatest(slot, j) as j) as tile, slot > j as second)),
          transform(if(parts[level + 1] is null, array(), sequence(0, parts[level + 1] - 1)), j -> struct(
            struct(pool, level as low, slot as i, level + 1 as high, j as j) as tile, false as second)),
          transform(if(parts[level - 1] is null, array(), sequence(0, parts[level - 1] - 1)), j -> struct(
            struct(pool, level - 1 as low, j as i, level as high, slot as j) as tile, true as second)))
    """)
    return single.unionByName(own.select("doc_id", *keep, F.inline(meets)))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` hundredths.

    docs needs doc_id (an integer) and text.  Returns, for each row, doc_id, n_shingles
    (distinct shingles) and component_id: the least doc_id reachable through links, its own
    without any.  Null texts and texts without words have no shingles and no links.
    Rows that share a doc_id count as one document; a null doc_id has no links and a null
    component_id.  Other columns are not read.

    Texts with equal shingle sets are joined first and stand for one another.  Min-hash
    bands put all texts that may be linked into pools; there, tiles banded by set size are
    compared through bit signatures and exact intersections.
    """
    scanned = stored(
        docs.select("doc_id", "text").mapInArrow(
            _scan(shingle_words),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest binary, bands array<long>",
        ),
        "shingled",
    )
    sets = scanned.where("n_shingles > 0 and doc_id is not null")
    equal = stored(sets.groupBy("digest").agg(F.min("doc_id").alias("lead")), "equal")
    leads = sets.join(equal, (sets["doc_id"] == equal["lead"]) & (sets["digest"] == equal["digest"]), "left_semi")
    bands = leads.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    near = (
        bands.withColumn("again", F.hash("band"))
        .join(shared.withColumn("again", F.hash("band")), ["band", "again"])
        .select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    )
    pools = connected_components(near)
    members = leads.select("doc_id", F.col("n_shingles").alias("size")).join(
        pools.select(F.col("node").alias("doc_id"), F.col("component").alias("pool")), "doc_id"
    )
    tiles = stored(banded_tiles(members, percent), "tiles")
    # Tiles grow with the documents: merge at every size, rather than broadcast while they are small.
    links = (
        docs.select("doc_id", "text")
        .join(tiles.hint("merge"), "doc_id")
        .groupBy("tile")
        .applyInArrow(_tile_links(shingle_words, percent), "a long, b long")
    )
    # Texts under one doc_id, and equal sets under several, join what their links join.
    twins = sets.select("doc_id", "digest", F.hash("digest").alias("again")).join(
        equal.withColumn("again", F.hash("digest")), ["digest", "again"]
    )
    groups = connected_components(links.unionByName(twins.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))))
    return (
        scanned.join(groups, scanned["doc_id"] == groups["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
