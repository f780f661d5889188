"""Removal of lines that repeat other lines of a collection but for small edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.collisions import spread
from loanscope.llm.components import connected_components
from loanscope.llm.near_duplicates import ROOM, TILE, banded_tiles
from loanscope.llm.shared import stored
from loanscope.llm.words import Words, mix

#: Fingerprints of similar lines may differ in this many of 64 bits.  Of real lines that differ in
#: a tenth of their letters at most, 98 in 100 are within it; of other lines, hardly any.
DIFFER = 15
#: Blocks of a line: the short runs of words with the least hashes, up to this many.
BLOCKS = 6
#: Lines of at most this many words take their blocks from runs of two words, longer ones from runs of three.
#: Lines of about this length take both, so that they meet neighbours on either side.
SHORT = 12
#: Numbers of words to replace in two lines where they differ, the fewest first.
NEXT = sorted(product(range(5), repeat=2), key=lambda n: (max(n), sum(n)))[1:]
#: Pairs of lines whose letters are compared at once, at most; fewer than FEW are faster one by one.
TOGETHER, FEW = 1024, 24
#: Bytes of lines that a task gathers before it compares them.
GATHER = 16_000_000
#: ASCII letters become small, digits 0 and signs blanks; other letters stay.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def normalised_lines(text: str | None) -> list[bytes]:
    """Each \\n-separated line in small letters, with 0 for digits, without signs, with single blanks."""
    return [b" ".join(line.split()) for line in (text or "").encode().translate(FOLD[:10] + b"\n" + FOLD[11:]).split(b"\n")]


def _line_key(line: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little", signed=True)


def _blocks(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each line, and how many it has.

    An edit touches only the runs of words around it.  So by the pigeonhole principle lines
    with few edits share most of their runs, and nearly always one of those with the least hashes.
    """
    length = np.diff(words.first)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    found = np.full((len(length), 2 * BLOCKS), none)
    for side, size, wanted in ((0, 2, (length >= 2) & (length <= SHORT + 1)), (BLOCKS, 3, length >= SHORT)):
        own = np.flatnonzero(wanted)
        if not len(own):
            continue
        codes, inside = words.windows(hashes, size)
        codes = codes[inside & np.repeat(wanted, length)]
        runs = length[own] - size + 1
        begin = np.cumsum(runs) - runs
        for k in range(side, side + BLOCKS):
            least = np.minimum.reduceat(codes, begin)
            found[own, k] = least
            codes[codes == np.repeat(least, runs)] = none
    there = found != none
    return found[there], there.sum(axis=1)


def _fingerprints(words: Words, hashes: np.ndarray) -> np.ndarray:
    """SimHash of each line: the bits that more than half of its pairs of words have."""
    pairs, inside = words.windows(hashes, 2)  # frequent words alone would make all lines alike
    hashes, length = np.where(inside, pairs, hashes), np.diff(words.first)
    # Counters of several bits lie side by side in one number, wide enough for the longest line.
    width = 16 if length.max() < 1 << 16 else 64
    lanes = np.uint64(sum(1 << at for at in range(0, 64, width)))
    prints = np.zeros(len(length), np.uint64)
    for k in range(width):
        votes = np.add.reduceat((hashes >> np.uint64(k)) & lanes, words.first[:-1])
        for at in range(0, 64, width):
            count = votes >> np.uint64(at) & np.uint64((1 << width) - 1)
            prints |= (2 * count > length).astype(np.uint64) << np.uint64(at + k)
    return prints


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of every line with letters or digits, and its length, blocks and SimHash fingerprint.

    Where a batch repeats a line, only the key is given again.
    """
    for batch in batches:
        seen: set[int] = set()
        for begin in range(0, batch.num_rows, 100):
            part = batch.slice(begin, 100)
            owner, place, keys, fresh, lines = [], [], [], [], []
            for own, text in enumerate(part["text"].to_pylist()):
                for i, line in enumerate(normalised_lines(text)):
                    if line:
                        key = _line_key(line)
                        if key not in seen:
                            seen.add(key)
                            fresh.append(len(keys))
                            lines.append(line)
                        owner.append(own)
                        place.append(i)
                        keys.append(key)
            if not keys:
                continue
            size, marks, count = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int32)
            blocks = np.zeros(0, np.uint64)
            if lines:
                words = Words(pa.array(lines, pa.binary()).cast(pa.string()))
                hashes = words.hashes()
                blocks, count[fresh] = _blocks(words, hashes)
                size[fresh], marks[fresh] = np.diff(words.offsets), _fingerprints(words, hashes)
            ends = np.append(0, np.cumsum(count)).astype(np.int32)
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(owner), part["row"].take(owner), pa.array(place, pa.int32()), pa.array(keys, pa.int64()),
                 pa.array(size), pa.array(marks.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(blocks.view(np.int64)))],
                ["doc_id", "row", "place", "line", "size", "mark", "blocks"],
            )


def _close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether fingerprints differ in few bits."""
    return np.bitwise_count(x ^ y) <= DIFFER


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least of the n items that each is joined with through the pairs (a, b)."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _close_sets(pool: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For rows sorted by pool, the first row of the set that close fingerprints join each with, within its pool."""
    begin = np.flatnonzero(np.append(True, pool[1:] != pool[:-1]))
    size = np.diff(np.append(begin, len(pool)))
    a, b = [], []
    for at in np.flatnonzero(size > 64):  # a large close set must not yield all its pairs
        own = marks[begin[at] : begin[at] + size[at]]
        pairs = np.array(list(spread(len(own), lambda i, rest: _close(own[rest], own[i]))), np.int64).reshape(-1, 2)
        a.append(pairs[:, 0] + begin[at])
        b.append(pairs[:, 1] + begin[at])
    left = np.repeat(np.where(size > 64, 0, size), size) - (np.arange(len(pool)) - np.repeat(begin, size)) - 1
    rows = np.flatnonzero(left > 0)
    step = 1
    while len(rows):
        hit = rows[_close(marks[rows], marks[rows + step])]
        a.append(hit)
        b.append(hit + step)
        step += 1
        rows = rows[left[rows] >= step]
    return _joined(len(pool), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(pool))


def _sets(most: int | None):
    """Sets of close lines among rows (pool, line, size, mark), which come sorted by pool and line.

    A set is named by its least line, so lines that meet in several blocks mostly form one set.  Without
    a limit, where one line may be in very many tiles, it is named by all its members instead.
    Rows of pools with more than `most` lines, or much text, are handed on as they are: `wide`.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["pool", "line", "size", "mark"]
        held, wide = [np.zeros(0, np.int64)] * 4, None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([x, batch[name].to_numpy()]) for x, name in zip(held, names)]
            pool, line, size, mark = held
            if not len(pool):
                continue
            new = np.append(True, (pool[1:] != pool[:-1]) | (line[1:] != line[:-1]))
            pool, line, size, mark = held = [x[new] for x in held]
            begin = np.flatnonzero(np.append(True, pool[1:] != pool[:-1]))
            rows = np.diff(np.append(begin, len(pool)))
            large = np.zeros(len(begin), bool) if most is None else (rows > most) | (rows > 1) & (np.add.reduceat(size, begin) > ROOM)
            large[0] |= wide is not None and pool[0] == wide
            # The last pool may go on in the next batch; a large one need not wait for it.
            waits = batch is not None and not large[-1]
            wide = pool[-1] if large[-1] else None
            large = np.repeat(large, rows)
            met = np.repeat(rows > 1, rows) & ~large
            if waits:
                met[begin[-1] :] = False
            out = [x[large] for x in held]
            yield pa.RecordBatch.from_arrays([*map(pa.array, out), pa.array(np.ones(len(out[0]), bool))], [*names, "wide"])
            held = [x[begin[-1] :] if waits else x[:0] for x in held]
            pool, line, size, mark = pool[met], line[met], size[met], mark[met]
            if len(pool):
                first = _close_sets(pool, mark.view(np.uint64))
                order = np.argsort(first, kind="stable")
                first = first[order]
                begin = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                rows = np.diff(np.append(begin, len(first)))
                own = line[order]
                name = np.minimum.reduceat(own, begin) if most else np.add.reduceat(mix(own.view(np.uint64)), begin).view(np.int64)
                name = np.repeat(name, rows)
                some = rows.repeat(rows) > 1
                out = [name[some], *(x[order][some] for x in (line, size, mark))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, out), pa.array(np.zeros(len(out[0]), bool))], [*names, "wide"])

    return sets


def line_filter(lines: DataFrame) -> np.ndarray:
    """Bits that tell which keys in column `line` may occur; one other key in eight at most seems to, but for huge tables."""
    size = 1 << max(15, min(27, (8 * lines.count()).bit_length()))
    bit = F.pmod("line", F.lit(size))
    # places in a bitmap count from 1 within its bucket
    rows = lines.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    maps = np.zeros((size // 32768 + 1, 4096), np.uint8)
    for row in rows.collect():  # 16 MB at most
        maps[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return maps


def _wanted_lines(maps: np.ndarray):
    """Key and normalised text of the lines that pass the filter, once for each batch."""
    size = (len(maps) - 1) * 32768

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list({line for text in batch["text"] for line in normalised_lines(text.as_py()) if line})
            keys = np.array(list(map(_line_key, lines)), np.int64)
            bit = keys % size
            bucket = np.where(bit > 0, (bit - 1) // 32768 + 1, 0)
            place = np.where(bit > 0, (bit - 1) % 32768, 0)
            hit = np.flatnonzero(maps[bucket, place // 8] >> (place % 8) & 1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[hit]), pa.array([lines[i] for i in hit], pa.binary())], ["doc_id", "text"])

    return wanted


def edit_distance(a: bytes, b: bytes) -> int:
    """Levenshtein distance, by columns kept as bits of whole numbers (Myers 1999)."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        cross = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(cross | up) & full, up & cross
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 | 1, fall << 1
        up = (fall | ~((same | down) | rise)) & full
        down = rise & (same | down) & full
    return distance


def edits_up_to(a: bytes, b: bytes, most: int) -> int:
    """The Levenshtein distance if it is at most `most`, else some larger number.

    Only places at most `most` apart can match then, so long lines need just that band of
    their columns (Hyyrö 2003), and lines that differ too much are left early.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    if len(a) <= max(64, 2 * most):
        return edit_distance(a, b)
    spare = np.subtract(*(np.bincount(np.frombuffer(line, np.uint8), minlength=256) for line in (a, b)))
    if max(spare[spare > 0].sum(), -spare[spare < 0].sum()) > most:  # letters that only one line has
        return most + 1
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    top = 2 * most
    full = (2 << top) - 1
    up, down, distance = full >> most << most, 0, most
    limit, row = top + len(b) - len(a), top
    for j, c in enumerate(b):
        same = places.get(c, 0)
        same = (same >> j - most if j > most else same << most - j) & full
        cross = ((((same & up) + up) ^ up) | same | down) & full
        rise, fall = down | ~(cross | up) & full, up & cross
        if j < len(a) - most:  # down the lower edge of the band, then along the last row
            distance += not cross >> top
        else:
            row -= 1
            distance += (rise >> row & 1) - (fall >> row & 1)
        if distance > limit:
            return most + 1
        cross >>= 1
        up, down = fall | ~(cross | rise) & full, cross & rise
    return distance


def _edits_within(a: bytes, b: bytes, most: int) -> bool:
    """Whether at most `most` edits lead from one line to the other.

    First, equal words are taken for each other, and only the few words between them are
    compared letter by letter.  That may find more edits than the best way, so where they are
    too many, or no equal words follow, the whole lines are compared.
    """
    x, y = a.split(), b.split()
    i = j = total = 0
    while total <= most and (i < len(x) or j < len(y)):
        if x[i : i + 1] == y[j : j + 1]:
            i, j = i + 1, j + 1
            continue
        for p, q in NEXT:
            if x[i + p : i + p + 1] == y[j + q : j + q + 1] != []:
                break
        else:
            p, q = len(x) - i, len(y) - j
            if max(p, q) > 5:
                total = most + 1
                break
        total += edits_up_to(b" ".join(x[i : i + p]), b" ".join(y[j : j + q]), most - total) + (not p or not q)
        i, j = i + p, j + q
    return total <= most or edits_up_to(a, b, most) <= most


def _few_edits(x: list[bytes], y: list[bytes], most: np.ndarray) -> np.ndarray:
    """Whether at most `most` edits, 250 or fewer, lead from each line of x to the one beside it in y, all at once.

    The usual table of distances is filled along its falling diagonals, as far from the main one
    as edits allow, for all pairs together.  Equal blanks behind both lines change no distance.
    """
    band, pairs = int(most.max()), len(x)
    size = np.array([list(map(len, x)), list(map(len, y))])
    steps = int(size.sum(axis=0).max()) + 1
    room = steps // 2 + 2 * band + 2  # the longest line and half a band on either side
    a, b = (
        np.frombuffer(b"".join(line.rjust(len(line) + band, b"\0").ljust(room, b"\0") for line in lines), np.uint8).reshape(pairs, room).T
        for lines in (x, y)
    )
    a, b = np.ascontiguousarray(a), np.ascontiguousarray(b[::-1])
    far = np.uint8(band + 1)  # larger distances need not be told apart
    # Every other diagonal changes in one step; in `odd`, one more stands on either side.
    even, odd = np.full((band + 1, pairs), far), np.full((band + 2, pairs), far)
    (odd[1:] if band % 2 else even)[band // 2] = 0
    differ, best = np.empty(even.shape, bool), np.empty(even.shape, np.uint8)
    sides = [(own, low, high, differ[: len(own)], differ[: len(own)].view(np.uint8), best[: len(own)])
             for own, low, high in ((even, odd[:-1], odd[1:]), (odd[1:-1], even[:-1], even[1:]))]
    for t in range(1, steps + 1):
        # own[m] is the distance of the first at + m bytes of x and the first t - at - m of y
        side = (t + band) % 2
        own, low, high, differs, more, other = sides[side]
        at = (t - band + side) // 2
        i, j = at - 1 + band, room - (t - at + band)
        np.not_equal(a[i : i + len(own)], b[j : j + len(own)], out=differs)
        np.add(own, more, out=own)
        np.minimum(low, high, out=other)
        np.add(other, 1, out=other)
        np.minimum(own, other, out=own)
        if t % (254 - band) == 0:  # a step adds one at most
            np.minimum(even, far, out=even)
            np.minimum(odd, far, out=odd)
    where = size[0] - size[1] + band
    each = np.arange(pairs)
    return np.where(where % 2, odd[(where + 1) // 2, each], even[where // 2, each]) <= most


def _alike(texts: list[bytes], size: np.ndarray, marks: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which of the lines a are similar to the lines b beside them."""
    high = np.maximum(size[a], size[b])
    hit = (np.minimum(size[a], size[b]) * 100 >= high * percent) & _close(marks[a], marks[b])
    most = (100 - percent) * high // 100
    order = np.flatnonzero(hit)
    order = order[np.argsort(high[order], kind="stable")]
    while len(order):
        # Lines of about the same length go together; few or very long ones, each for itself.
        some = order[: min(TOGETHER, np.searchsorted(high[order], high[order[0]] * 3 // 2 + 16, "right"))]
        order = order[len(some) :]
        x, y = ([texts[i] for i in side[some]] for side in (a, b))
        if len(some) < FEW or most[some[-1]] > 250:
            hit[some] = [_edits_within(*pair) for pair in zip(x, y, most[some].tolist())]
        else:
            hit[some] = _few_edits(x, y, most[some])
    return hit


def _set_links(pool: np.ndarray, line: np.ndarray, marks: np.ndarray, texts: list[bytes], percent: int) -> pa.RecordBatch:
    """Each line with the first one of its set that similar lines join it with; rows come sorted by pool."""
    size = np.array(list(map(len, texts)), np.int64)
    n = len(pool)
    lead, reached, rows = np.arange(n), np.zeros(n, bool), np.arange(n)
    while len(rows):
        begin = np.flatnonzero(np.append(True, pool[rows[1:]] != pool[rows[:-1]]))
        count = np.diff(np.append(begin, len(rows)))
        # In each set, a line reached before, or else the next one, meets all that are not reached.
        turn = np.minimum.reduceat(rows + n * ~reached[rows], begin) % n
        reached[turn] = True
        other = np.repeat(turn, count)
        apart = ~reached[rows]
        a, b = other[apart], rows[apart]
        hit = _alike(texts, size, marks, a, b, percent)
        lead[b[hit]] = lead[a[hit]]
        reached[b[hit]] = True
        left = np.repeat(np.logical_or.reduceat(~reached[rows], begin), count)
        rows = rows[left & (rows != other)]
    some = np.flatnonzero(lead != np.arange(n))
    return pa.RecordBatch.from_arrays([pa.array(line[some]), pa.array(line[lead[some]])], ["a", "b"])


def _similar(percent: int):
    """Links that suffice to join the similar lines of each set, from rows (pool, line, mark, text) sorted by pool and line."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, room = [np.zeros(0, np.int64)] * 3, [], GATHER
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([x, batch[name].to_numpy()]) for x, name in zip(held, ("pool", "line", "mark"))]
                texts += batch["text"].to_pylist()
                room -= batch["text"].nbytes
                if room > 0:
                    continue
            room, pool = GATHER, held[0]
            if len(pool):  # the last set may go on in the next batch
                end = len(pool) if batch is None else int(np.argmax(pool == pool[-1]))
                yield _set_links(pool[:end], held[1][:end], held[2][:end].view(np.uint64), texts[:end], percent)
                held, texts = [x[end:] for x in held], texts[end:]

    return links


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines at the given places."""
    for batch in batches:
        texts, lines, removed = [], [], []
        for text, places in zip(batch["text"], batch["places"]):
            parts = (text.as_py() or "").split("\n")
            gone = set(places.as_py() or ())
            texts.append("\n".join(part for i, part in enumerate(parts) if i not in gone))
            lines.append(len(parts))
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_lines", "n_removed"],
        )


def remove_fuzzy_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Keep one line of each group of similar lines in the whole collection.

    docs needs doc_id and text.  Lines are compared in small letters, with every digit as
    0 and without signs.  Two lines are similar if their edit distance is at most
    100 - `percent` hundredths of the longer one; groups are closed under similarity.  The
    occurrence with the least doc_id, then the first in the text, stays.  Lines without
    letters or digits always stay.  Returns doc_id, text, n_lines and n_removed; a null text
    counts as empty.  Rows that repeat a doc_id and its text lose and keep the same lines.
    Other columns are not read.

    Lines meet in blocks, short runs of words that few edits leave alone.  There lines with close
    fingerprints form sets, and the lines of a set are compared by their letters.  A few similar
    pairs in a hundred are missed: they share no block, or have prints too far apart.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = stored(
        docs.mapInArrow(_scan, f"doc_id {kind}, row long, place int, line long, size int, mark long, blocks array<long>"), "lines"
    )
    fields = "pool long, line long, size long, mark long, wide boolean"
    posts = lines.select(F.explode("blocks").alias("pool"), "line", "size", "mark")
    met = stored(posts.repartition("pool").sortWithinPartitions("pool", "line").mapInArrow(_sets(TILE), fields), "met")
    sets, wide = met.where("not wide"), met.where("wide").drop("wide").distinct()
    if not wide.isEmpty():
        tiles = banded_tiles(wide.withColumnRenamed("line", "doc_id"), percent, keep=("size", "mark"))
        tiles = tiles.select(F.xxhash64("tile").alias("pool"), F.col("doc_id").alias("line"), "size", "mark")
        sets = sets.unionByName(tiles.repartition("pool").sortWithinPartitions("pool", "line").mapInArrow(_sets(None), fields))
    members = stored(sets.select("pool", "line", "mark").distinct(), "members")
    # Few lines are in a set: a filter picks them where the texts are read, and the join is exact.
    texts = docs.select("text").mapInArrow(_wanted_lines(line_filter(members)), "doc_id long, text binary").dropDuplicates(["doc_id"])
    links = (
        members.join(texts, F.col("line") == F.col("doc_id")).select("pool", "line", "mark", "text")
        .repartition("pool").sortWithinPartitions("pool", "line").mapInArrow(_similar(percent), "a long, b long")
    )
    # Only lines that occur again, as they are or with edits, can go.
    again = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    groups = again.join(connected_components(links), F.col("line") == F.col("node"), "full").select(
        F.coalesce("line", "node").alias("line"), F.coalesce("component", "line").alias("group"), F.hash(F.coalesce("line", "node")).alias("again")
    )
    places = lines.select("line", "doc_id", "place", "row", F.hash("line").alias("again"))
    places = stored(places.join(groups, ["line", "again"]).select("group", "doc_id", "place", "row"), "places")
    stays = places.groupBy("group").agg(F.min(F.struct("doc_id", "place", "row")).alias("stays")).withColumn("again", F.hash("group"))
    gone = (
        places.withColumn("again", F.hash("group"))
        .join(stays, ["group", "again"])
        .where((F.col("row") != F.col("stays.row")) | (F.col("place") != F.col("stays.place")))
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"))
    )
    return (
        docs.join(gone.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "places")
        .mapInArrow(_without, f"doc_id {kind}, text string, n_lines long, n_removed long")
    )


def documents_without_fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat others but for small edits."""
    return remove_fuzzy_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
