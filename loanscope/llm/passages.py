"""Removal of passages that occur more than once anywhere in a collection."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shared import stored
from loanscope.llm.words import Words, slices, slide

#: Words of the short runs that stand for the windows around them in the sketch.
MARK_WORDS = 8
#: Counters in each row of the sketch; it is kept sparse, so only counters in use take room.
SKETCH_WIDTH = 1 << 40
#: Words of input for each group of the exact pass, which bounds a group's memory.
WORDS_PER_GROUP = 4_000_000


def _window_marks(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of the short runs inside each window, and of each short run itself."""
    run = min(MARK_WORDS, size)
    runs, _ = words.windows(hashes, run)
    return slide(runs[: len(runs) - run + 1], size - run + 1, np.minimum), runs


def _scan(size: int):
    """Digest of each text's words, and its marks: two equal windows always share a mark that occurs twice."""
    run = min(MARK_WORDS, size)
    reach = size - run + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in slices(batch):
                hashes = words.hashes()
                least, runs = _window_marks(words, hashes, size)
                digests, marks = [], []
                raw = words.data.tobytes()
                for i in range(part.num_rows):
                    at = words.of(i)
                    n = at.stop - at.start
                    digests.append(
                        hashlib.sha256(b" ".join(raw[words.offsets[i]:words.offsets[i + 1]].split())).digest()
                    )
                    if n < size:
                        marks.append(np.zeros(0, np.int64))
                        continue
                    low = least[at.start : at.stop - size + 1]
                    edge = np.zeros(reach - 1, np.uint64)
                    chosen = slide(np.concatenate([edge, low, edge]), reach, np.maximum)
                    own = runs[at.start : at.stop - run + 1]
                    value, times = np.unique(own[own == chosen], return_counts=True)
                    marks.append(np.concatenate([value, value[times > 1]]).view(np.int64))
                ends = np.cumsum([0, *map(len, marks)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"],
                        pa.array(np.diff(words.first)),
                        pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(ends, np.concatenate(marks)),
                    ],
                    ["row", "n_words", "digest", "marks"],
                )

    return scan


def _estimated_repeats(marks: DataFrame, depth: int) -> DataFrame:
    """Rows (row, mark) of `marks` whose count-min estimate is two or more.

    Every partition adds up its own sparse sketch, and the shuffle merges them.  An
    estimate is never below the true count, so no repeated mark is lost.
    """
    cell = [F.pmod(F.xxhash64("mark", F.lit(i)), F.lit(SKETCH_WIDTH)) for i in range(depth)]
    sketch = (
        marks.select("hits", F.posexplode(F.array(*cell)).alias("line", "cell"))
        .groupBy("line", "cell")
        .agg(F.sum("hits").alias("hits"))
        .where("hits > 1")
    )
    sketch = stored(sketch.select("line", "cell"), "sketch")
    for i in range(depth):
        full = sketch.where(F.col("line") == i).select("cell")
        marks = marks.withColumn("cell", cell[i]).join(full, "cell", "left_semi").drop("cell")
    return marks.select("row", "mark")


def _candidate_windows(size: int, groups: int):
    """Two 64-bit hashes of every window whose mark is estimated repeated, packed by group."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in slices(batch):
                hashes = words.hashes()
                least, _ = _window_marks(words, hashes, size)
                one, _ = words.windows(hashes, size)
                two, _ = words.windows(words.hashes(seed=1), size)
                rows = part["row"].to_numpy(zero_copy_only=False)
                alone = part["alone"].to_numpy(zero_copy_only=False)
                found = part["marks"]
                begin, values = found.offsets.to_numpy(), found.values.to_numpy(zero_copy_only=False).view(np.uint64)
                doc, start = [], []
                for i in range(part.num_rows):
                    at = words.of(i)
                    if at.stop - at.start >= size:
                        low = least[at.start : at.stop - size + 1]
                        hit = np.flatnonzero(np.isin(low, values[begin[i] : begin[i + 1]]))
                        doc.append(np.full(len(hit), i))
                        start.append(hit)
                if not doc:
                    continue
                doc, start = np.concatenate(doc), np.concatenate(start)
                one, two, mark = (x[words.first[doc] + start] for x in (one, two, least))
                group = (mark % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
                ends = np.append(cuts, len(order)).astype(np.int32)
                lists = [rows[doc], start.astype(np.int32), alone[doc], one.view(np.int64), two.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[order][cuts]), *(pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in lists)],
                    ["part", "row", "start", "alone", "one", "two"],
                )

    return emit


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Runs of neighbouring windows of one group that occur again: row, first start and end of starts.

    A group has all windows of its marks, and neighbours mostly share a mark, so a text has
    about as many runs as marks, however many groups there are.
    """
    row, start, alone, one, two = (
        table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for c in ("row", "start", "alone", "one", "two")
    )
    order = np.lexsort((two, one))
    one, two = one[order], two[order]
    head = np.ones(len(order), bool)
    head[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    begin = np.flatnonzero(head)
    times = np.add.reduceat(np.where(alone[order], 1, 2), begin)
    again = order[np.repeat(times > 1, np.diff(np.append(begin, len(order))))]
    again = again[np.lexsort((start[again], row[again]))]
    row, start = row[again], start[again]
    cut = np.ones(len(row), bool)
    cut[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(cut)
    last = np.append(begin[1:], len(row)) - 1
    return pa.table({"row": row[begin], "start": start[begin], "stop": start[last[: len(begin)]] + 1})


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, whole, runs in zip(batch["text"], batch["whole"], batch["runs"]):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if whole.as_py():
                    kept = []
                elif runs.is_valid:
                    start, stop = (runs.values.field(c).to_numpy() for c in ("start", "stop"))
                    cover = np.bincount(start, minlength=n + 1) - np.bincount(stop + size - 1, minlength=n + 1)
                    kept = [words[j] for j in np.flatnonzero(np.cumsum(cover[:n]) == 0)]
                else:
                    kept = words
                texts.append(b" ".join(kept).decode())
                before.append(n)
                removed.append(n - len(kept))
            rest = [c for c in batch.schema.names if c not in ("text", "whole", "runs")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in rest), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array(removed, pa.int64())],
                [*rest, "text", "n_words", "n_removed"],
            )

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 35, sketch_depth: int = 2) -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts anywhere else.

    docs needs doc_id and text.  Returns doc_id, text (the kept words, joined by single
    spaces), n_words and n_removed, one row for each input row.  Windows are judged on
    the input, not on what is left.  A null text counts as empty; texts of fewer words
    than a window lose nothing; rows that repeat one another are copies and so lose
    every window.  Other columns are not read.

    A count-min sketch of a small share of the short word runs, chosen so that equal
    windows share one, tells which windows may repeat.  Only these are compared exactly,
    by 128-bit hashes.  Texts that are equal as a whole are counted first and stand for
    one another, so a large group of copies adds the windows of one text.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    scanned = stored(
        docs.select("row", "text").mapInArrow(
            _scan(window), "row long, n_words long, digest binary, marks array<long>"
        ),
        "scanned",
    )
    copies = scanned.groupBy("digest").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.max("n_words").alias("n_words"),
        F.sum("n_words").alias("words"),
    )
    copies = stored(copies, "copies")
    groups = 1 + int(copies.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_GROUP
    leads = scanned.select("row", "marks").dropDuplicates(["row"]).join(
        copies.select("row", (F.col("copies") == 1).alias("alone")), "row"
    )
    marks = leads.select("row", F.when(F.col("alone"), 1).otherwise(2).alias("hits"), F.explode("marks").alias("mark"))
    likely = _estimated_repeats(marks, sketch_depth).groupBy("row").agg(F.collect_set("mark").alias("marks"))
    likely = stored(likely.join(copies.select("row", (F.col("copies") == 1).alias("alone")), "row"), "likely")
    windows = docs.join(likely, "row").select("row", "text", "alone", "marks").mapInArrow(
        _candidate_windows(window, groups),
        "part int, row array<long>, start array<int>, alone array<boolean>, one array<long>, two array<long>",
    )
    partly = (
        windows.groupBy("part")
        .applyInArrow(_repeated_windows, "row long, start int, stop int")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
        .withColumn("whole", F.lit(False))
    )
    twins = copies.where((F.col("copies") > 1) & (F.col("n_words") >= window)).select("digest", F.hash("digest").alias("again"))
    whole = (
        scanned.select("row", "digest", F.hash("digest").alias("again"))
        .join(twins, ["digest", "again"])
        .select("row", F.lit(None).cast("array<struct<start:int,stop:int>>").alias("runs"), F.lit(True).alias("whole"))
        .distinct()
    )
    found = partly.join(whole.select("row"), "row", "left_anti").unionByName(whole)
    return (
        docs.join(found, "row", "left")
        .select("doc_id", "text", "whole", "runs")
        .mapInArrow(_cut(window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of what is left of each document without its repeated passages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
