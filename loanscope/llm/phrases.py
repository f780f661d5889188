"""Phrases whose words stay together, mined from a weighted graph of overlapping word runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.llm.shared import stored
from loanscope.llm.words import Words, mix, slices

#: Words of the longest phrases, the edges of the graph.
LONGEST = 4
#: Signs that end a piece of text; no phrase reaches over them.
STOPS = b".,;:!?\n\x0b\x0c\r"
#: Edges that a task gathers before it passes them on, and words of input for each group of edges.
HELD, WORDS_PER_GROUP = 600_000, 1_000_000
#: Words with at least this share of all words.  Pairs of two such words are spread over all groups.
FREQUENT = 1 / 1024
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
STEP = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _key(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each run of words, given column by column."""
    total = np.zeros(len(words[0]), np.uint64)
    for step, column in zip(STEP, words):
        total = mix(total + column * step)
    return total


def _word_codes(part: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A code of each word together with its language, never 0, and the text that it lies in."""
    words.data = SMALL[words.data]
    text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
    named = part["lang"].dictionary_encode()
    digests = b"".join(hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in named.dictionary.to_pylist())
    langs = np.frombuffer(digests, np.uint64)
    return np.maximum(mix(words.hashes() + langs[named.indices.to_numpy()][text]), np.uint64(1)), text


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in runs of texts."""
    for batch in batches:
        for part, words in slices(batch, room=1 << 21, stops=STOPS):
            codes, text = _word_codes(part, words)
            distinct, first, n = np.unique(codes, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            spelled = [raw[a:b] for a, b in zip(words.start[first], words.end[first])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), part["lang"].take(pa.array(text[first])), pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n)],
                ["code", "lang", "word", "n"],
            )


def _merged(edges: np.ndarray, n: np.ndarray, size: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of the first `size` rows of `edges`, with the sums of n."""
    order = np.argsort(_key(list(edges[:size])), kind="stable")
    edges, n = edges[:size, order], n[order]
    head = np.ones(len(n), bool)
    head[1:] = (edges[:, 1:] != edges[:, :-1]).any(axis=0)
    begin = np.flatnonzero(head)
    return edges[:, begin], np.add.reduceat(n, begin) if len(n) else n


def _edges(frequent: np.ndarray, groups: int):
    """Edges of the graph, that is runs of LONGEST words, packed by group.

    A run that a piece's end cuts short has 0 for the words it lacks.  Runs that begin with
    the same two words share a group, but for two frequent ones.
    """

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        edges, n = np.hstack([e for e, _ in held]), np.concatenate([n for _, n in held])
        held.clear()
        edges, n = _merged(edges, n)
        spread = np.isin(edges[0], frequent) & np.isin(edges[1], frequent)
        group = (_key([edges[0], edges[1], np.where(spread, edges[2], 0)]) % np.uint64(groups)).astype(np.int32)
        order = np.lexsort((edges[1], edges[0], group))  # neighbours alike take less room
        group = group[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        ends = np.append(cuts, len(group)).astype(np.int32)
        columns = [*edges[:, order].view(np.int64), n[order]]
        return pa.RecordBatch.from_arrays(
            [pa.array(group[cuts]), *(pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns)],
            ["part", *(f"w{k}" for k in range(LONGEST)), "n"],
        )

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part, words in slices(batch, stops=STOPS):
                codes, text = _word_codes(part, words)
                if not len(codes):
                    continue
                stops = np.concatenate([[0], np.cumsum(np.isin(words.data, list(STOPS)))])
                goes_on = np.zeros(len(codes), bool)
                goes_on[:-1] = (text[1:] == text[:-1]) & (stops[words.start[1:]] == stops[words.end[:-1]])
                edges = np.zeros((LONGEST, len(codes)), np.uint64)
                edges[0] = codes
                inside = goes_on
                for k in range(1, LONGEST):
                    edges[k, :-k] = np.where(inside[:-k], codes[k:], 0)
                    inside = inside & np.append(goes_on[k:], np.zeros(k, bool))[: len(codes)]
                held.append((edges[:, goes_on], np.ones(goes_on.sum(), np.int64)))
                size += goes_on.sum()
                if size > HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return emit


def _flows(frequent: np.ndarray, least: int):
    """Counts of a group's runs of two to LONGEST words, from the edges that begin with them.

    What flows out of a node, and what ends there, is how often its words occur.  Where all of
    it takes one edge, node and edge are one path and share a row: it stands for its first
    `low` to `high` words.  Runs seen fewer than `least` times are left out, but for pairs that
    other groups have too.
    """

    def flows(table: pa.Table) -> pa.Table:
        columns = [table[c].combine_chunks().flatten().to_numpy() for c in table.column_names if c != "part"]
        edges, n = _merged(np.stack(columns[:-1]).view(np.uint64), columns[-1])
        found = []
        longer = np.zeros((LONGEST, 0), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for size in range(LONGEST, 1, -1):
            runs, count = (edges, n) if size == LONGEST else _merged(edges, n, size)
            edges, n = runs, count
            wanted = runs[-1] > 0
            split = np.isin(runs[0], frequent) & np.isin(runs[1], frequent) if size == 2 else np.zeros(len(count), bool)
            keep = wanted & ((count >= least) | split)
            full = np.zeros((LONGEST, keep.sum()), np.uint64)
            full[:size], count, split = runs[:, keep], count[keep], split[keep]
            words, total, low, high = longer
            # a longer run with the same flow takes this one in
            key = _key([*full[:size], count.view(np.uint64)])
            above = _key([*words[:size], total.view(np.uint64)])
            taken = np.isin(key, above[low == size + 1]) & ~split
            low = np.where((low == size + 1) & np.isin(above, key[taken]), size, low)
            new = ~taken
            longer = (
                np.hstack([words, full[:, new]]), np.append(total, count[new]),
                np.append(low, np.full(new.sum(), size)), np.append(high, np.full(new.sum(), size)),
            )
        words, total, low, high = longer
        return pa.table({
            "words": pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * LONGEST, pa.array(words.T.ravel().view(np.int64))),
            "n": total, "low": low.astype(np.int32), "high": high.astype(np.int32),
        })

    return flows


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(words, phrases): all words (code, lang, word, n), and the runs of two to LONGEST words (codes, n) seen `least` times or more."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = docs.mapInArrow(_count_words, "code long, lang string, word string, n long")
    words = stored(words.groupBy("code", "lang", "word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") >= total * FREQUENT).select("code").collect()  # 1 / FREQUENT words at most
    frequent = np.array([r["code"] for r in common], np.int64).view(np.uint64)
    arrays = ", ".join(f"w{k} array<long>" for k in range(LONGEST))
    paths = (
        docs.mapInArrow(_edges(frequent, 1 + total // WORDS_PER_GROUP), f"part int, {arrays}, n array<long>")
        .groupBy("part").applyInArrow(_flows(frequent, least), "words array<long>, n long, low int, high int")
    )
    runs = paths.select(F.explode(F.sequence("low", "high")).alias("size"), "words", "n").select(F.slice("words", 1, F.col("size")).alias("codes"), "n")
    return words, stored(runs.groupBy("codes").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def mine_phrases(docs: DataFrame, least: int = 30, best: int = 2000, covered: int = 80) -> DataFrame:
    """The `best` phrases of two to LONGEST words of each language whose words belong together most.

    docs needs text and lang; a null text counts as empty, a null lang as `und`.  Texts are
    read in small ASCII letters and cut into pieces at STOPS.  Returns lang, rank, phrase, a
    (its occurrences), l and r (those of its first and last part), n (all words of the language)
    and score: 2000000 a / (l + r), rounded down, for the cut into two parts where it is
    least, the first of equal ones.  Phrases need `least` occurrences; one that lies in a
    longer phrase with `covered` hundredths of its occurrences is left out.  Repeated rows
    count each time.  An empty table gives an empty result.
    """
    words, phrases = count_phrases(docs, least)
    counts = phrases.unionByName(words.where(F.col("n") >= least).select(F.array("code").alias("codes"), "n"))
    cuts = phrases.select("codes", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("codes", 1, F.col("k")), "tail": F.slice("codes", F.col("k") + 1, LONGEST)})
    cuts = cuts.join(counts.select(F.col("codes").alias("head"), F.col("n").alias("l")), "head")
    cuts = cuts.join(counts.select(F.col("codes").alias("tail"), F.col("n").alias("r")), "tail")
    score = F.expr("(2000000 * cast(a as decimal(25, 0))) div (cast(l as decimal(25, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("codes", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(f"""
        filter(flatten(transform(sequence(1, size(codes) - 1), at -> transform(sequence(2, {LONGEST - 1}), n -> slice(codes, at, n)))),
               part -> size(part) between 2 and size(codes) - 1)""")
    outer = phrases.where(F.size("codes") > 2).select(F.explode(F.array_distinct(inner)).alias("codes"), "n")
    outer = outer.groupBy("codes").agg(F.max("n").alias("longer"))
    part = F.col("longer").cast("decimal(25, 0)") * 100 >= F.col("a").cast("decimal(25, 0)") * covered
    free = scored.join(outer, "codes", "left").where(~F.coalesce(part, F.lit(False)))

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    named = free.join(words.select("code", "lang"), F.col("codes")[0] == F.col("code"))
    order = [F.desc("cut.score"), F.desc("a")]
    top = named.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= best)
    top = stored(top.select("lang", "codes", "a", "cut"), "top")
    spelled = (
        top.select("codes", F.posexplode("codes").alias("at", "code"))
        .join(words.select("code", "word"), "code")
        .groupBy("codes").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("codes", F.array_join(F.col("spelled.word"), " ").alias("phrase"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    ranked = top.join(spelled, "codes").withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of all documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
