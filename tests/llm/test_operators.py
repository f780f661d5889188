"""Each operator against a plain version, a round trip or held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanscope.llm import languages as lang
from loanscope.llm.archive import read_archive, write_archive
from loanscope.llm.collisions import collision_groups
from loanscope.llm.components import connected_components
from loanscope.llm.exact_duplicates import exact_duplicates
from loanscope.llm import fuzzy_lines, near_duplicates, phrases
from loanscope.llm.fuzzy_lines import edit_distance, remove_fuzzy_lines
from loanscope.llm.manifest import merkle_manifest
from loanscope.llm.mixing import mix_documents
from loanscope.llm.near_duplicates import near_duplicate_groups
from loanscope.llm.packing import best_fit_decreasing, pack_documents
from loanscope.llm.passages import remove_repeated_passages
from loanscope.llm.phrases import mine_phrases
from loanscope.llm.pseudonyms import pseudonymise
from loanscope.llm.words import span_hashes

SCHEMA = "doc_id long, text string, lang string, source string, row int, digest string"


def words(rnd, n):
    return [rnd.choice("abcdefgh") * rnd.randint(1, 3) + rnd.choice("xyz") + str(rnd.randint(0, 99)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts, copies, near copies, shared passages, repeats, and odd rows."""
    rnd = random.Random(5)
    out = [" ".join(words(rnd, rnd.randint(1, 150))) for _ in range(60)]
    passage = " ".join(words(rnd, 60))
    out += [out[3], out[3].replace(" ", "\n\t"), out[3], "b" + out[4], out[5] + " end", out[5] + " END\r\n"]
    out += [" ".join(words(rnd, 20)) + " " + passage + " " + " ".join(words(rnd, 9)) for _ in range(8)]
    out += ["same word " * 80, None, "", "  \n ", "é è x", "A b C", "a B c", "one " * 20000]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeated_passages_equal_plain_windows(docs, texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    for i, w in enumerate(split):
        gone = {j + k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(35)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["text"].encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_exact_duplicates_equal_plain_grouping(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for r in exact_duplicates(docs).collect():
        same = [i for i, t in enumerate(plain) if t == plain[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (same[0], len(same), same[0] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()


def test_archive_round_trip(spark, texts, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    write_archive(pages, scratch_dir + "/a")
    got = {int(r["page_id"]): r for r in read_archive(spark, scratch_dir + "/a").collect()}
    first = {}
    for i, t in enumerate(texts):
        body = (t or "").encode()
        repeat = len(body) >= 100 and body in first
        head, _, content = bytes(got[i]["record"]).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head) and content == (b"" if repeat else body) + b"\r\n\r\n"
        assert (bytes(got[i]["payload"]), got[i]["record_type"]) == (body, "revisit" if repeat else "response")
        assert got[i]["refers_to"] == (str(first[body]) if repeat else None)
        first.setdefault(body, i)
    assert spark.read.parquet(scratch_dir + "/a/payloads").count() == len(first)


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = sorted(pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, t in enumerate(texts):
        joined = [x for r in pieces if r["doc_id"] == i for x in r["ids"]]
        assert joined == [*plain.encode(t or "", add_special_tokens=False).ids, 0]
    filled = {}
    for r in sorted(pieces, key=lambda r: r["offset"]):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + len(r["ids"])
    assert max(filled.values()) <= 1024


def test_best_fit_takes_the_tightest_window():
    rnd = random.Random(2)
    sizes = np.array([rnd.randint(1, 64) for _ in range(500)])
    window, _ = best_fit_decreasing(sizes, 64)
    rooms = []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [r for r in rooms if r >= sizes[i]]
        rooms.remove(min(fits)) if fits else None
        rooms.append((min(fits) if fits else 64) - sizes[i])
    used = np.bincount(window, weights=sizes)
    assert sorted(64 - used) == sorted(rooms)


def test_pseudonyms_link_values_and_can_be_undone(spark):
    rows = [  # values made up for this test
        (1, "to Bob.7x@mail2.example.com from 27.178.215.227, 999.1.1.1 on 2024-02-30 and 2024-02-29"),
        (2, "card 4429820930819525, 4429-8209-3081-9525, not 4429820930819526; call (316) 555-2121"),
        (3, None), (4, ""), (5, "27.178.215.227"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = {r["doc_id"]: r for r in pseudonymise(docs, "key").collect()}
    assert [new[i]["n_replaced"] for i in range(1, 6)] == [3, 3, 0, 0, 1]
    assert "999.1.1.1" in new[1]["text"] and "2024-02-30" in new[1]["text"] and "4429820930819526" in new[2]["text"]
    assert new[5]["text"] in new[1]["text"] and new[5]["text"] != rows[4][1]
    assert dict(pseudonymise(pseudonymise(docs, "key").drop("n_replaced"), "key", back=True).select("doc_id", "text").collect()) == dict(rows)


def test_pseudonyms_cover_phone_numbers_of_many_formats(spark):
    phones = [  # made up for this test
        "+1 (017) 555-7713", "(017) 555-7713", "116-055-7713", "+15550177713", "+44 20 7946 0958", "+44 (0)20 7946 0958",
        "020 7946 0958", "+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "+49 30 123456", "030/1234567",
        "+34 912 345 678", "912 345 678", "912 34 56 78", "+351 21 123 4567", "(0161) 496 0000",
    ]
    rows = [(i, f"call {p} 190.137.223.204 or {p} 2024-02-29, {p}.") for i, p in enumerate(phones)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = pseudonymise(docs, "key")
    new = {r["doc_id"]: r for r in hidden.collect()}
    for i, p in enumerate(phones):
        assert new[i]["n_replaced"] == 5 and p not in new[i]["text"], (p, new[i])
        assert re.sub("[0-9]", "0", new[i]["text"].split(" or ")[1]) == re.sub("[0-9]", "0", rows[i][1].split(" or ")[1])
    shown = lambda i: re.sub("[^0-9]", "", new[i]["text"].rsplit(", ", 1)[1])
    assert shown(0)[1:] == shown(1) and shown(4)[2:] == shown(6)[1:] and shown(7)[2:] == shown(8)[1:] and shown(12)[2:] == shown(13)
    assert dict(pseudonymise(hidden.drop("n_replaced"), "key", back=True).select("doc_id", "text").collect()) == dict(rows)


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(1, 9), rnd.choice("aaaab"), rnd.choice("xxy")) for i in range(4000)] + [(5000, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    share = lambda name: spark.createDataFrame([(name[0], 0.5), (name[1], 0.5)], "value string, target double")
    got = mix_documents(docs, targets={"source": share("ab"), "lang": share("xy")}, share=0.2)
    for name in ("source", "lang"):
        expected = got.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum(F.col("tokens") * F.col("probability")).alias("n"))
        a, b = (r["n"] for r in expected.collect())
        assert a == pytest.approx(b, rel=0.01)
    assert not got.where("doc_id = 5000").first()["kept"]


def test_mixture_repeats_scarce_combinations(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(1, 9), rnd.choice("aaaab"), rnd.choice("xxy")) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    share = lambda name: spark.createDataFrame([(name[0], 0.5), (name[1], 0.5)], "value string, target double")
    got = mix_documents(docs, targets={"source": share("ab"), "lang": share("xy")}).cache()
    assert got.agg(F.max("copies")).first()[0] > 1
    for name in ("source", "lang"):
        drawn = got.groupBy(name).agg(F.sum(F.col("tokens") * F.col("copies")).alias("n"))
        a, b = (r["n"] for r in drawn.collect())
        assert a == pytest.approx(b, rel=0.04)
        assert a + b == pytest.approx(0.7 * got.agg(F.sum("tokens")).first()[0], rel=0.04)


def test_pipeline_repeats_documents_as_drawn(spark):
    rows = [(i, "some words here " * 5, "en" if i else "fr", "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = corpus_pipeline.mixed(spark, docs, "")
    assert got.columns == docs.columns
    assert got.where("doc_id = 0").count() > 1 and 200 < got.count() < 400


def test_pipeline_keeps_texts_that_share_an_id(spark, scratch_dir):
    """Rows with a shared or no doc_id stay unless an operator rejects their own text."""
    rnd = random.Random(9)
    text = lambda: " ".join(words(rnd, 60)) + "."
    long, other, null = text(), text(), text()
    rows = [(1, long), (1, other), (None, null), (2, long.replace(" ", "  ")), (3, other + " end"), (3, other + " end"), (4, None), (5, "123 !"), (6, text())]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, "").cache()
        assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted([(1, long), (1, other), (0, null), (6, rows[-1][1])])
    docs.write.parquet(scratch_dir + "/all/documents.parquet")
    assert set(r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir + "/all").collect()) <= {1, None, 6}
    docs.limit(0).write.parquet(scratch_dir + "/none/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir + "/none").count() == 0


def test_fuzzy_lines_keep_one_of_each_group(spark):
    line = "The quick brown fox number 7 jumps over the lazy dog near the old river bank today"
    rows = [(1, line + "\nown line of one"), (2, "other things\n" + line.replace("7", "8").upper() + "!"), (3, None), (4, "\n\n--")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_fuzzy_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other things", 1), 3: ("", 0), 4: ("\n\n--", 0)}


def fuzzy_groups(clean):
    """Groups of lines by edit similarity alone, comparing every pair that their letters allow."""
    letters = np.array([np.bincount(np.frombuffer(x, np.uint8), minlength=256) for x in clean])
    size = letters.sum(axis=1)
    group = np.arange(len(clean))
    for i in range(1, len(clean)):
        longer = np.maximum(size[:i], size[i])
        near = 10 * np.maximum(letters[:i] - letters[i], 0).sum(axis=1) <= longer
        for j in np.flatnonzero(near & (10 * np.maximum(letters[i] - letters[:i], 0).sum(axis=1) <= longer)):
            if group[i] != group[j] and edit_distance(clean[i], clean[j]) * 10 <= longer[j]:
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
    return group


def test_fuzzy_line_groups_equal_all_pairs(spark):
    """One-line texts with small edits against a comparison of every pair."""
    rnd = random.Random(3)
    lines = []
    for _ in range(12):
        base = "".join(rnd.choices("abcdefghij    ", k=400))
        for _ in range(12):
            at = rnd.randrange(400)
            lines.append(base[:at] + rnd.choice("xyz") + base[at + 1 :])
    rnd.shuffle(lines)
    group = fuzzy_groups([fuzzy_lines.normalised_lines(line)[0] for line in lines])
    assert 12 <= len(set(group)) < len(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r["doc_id"] for r in remove_fuzzy_lines(docs).where("n_removed = 0").collect()}
    assert kept == set(group)


def test_fuzzy_lines_of_real_texts_are_found(spark):
    """At least nine in ten of the lines that edit similarity alone would remove, and no other."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    lines = {x for r in docs.collect() for x in fuzzy_lines.normalised_lines(r["text"]) if x}
    total = sum(bool(x) for r in docs.collect() for x in fuzzy_lines.normalised_lines(r["text"]))
    wanted = total - len(set(fuzzy_groups(sorted(lines))))
    found = remove_fuzzy_lines(docs).agg(F.sum("n_removed")).first()[0]
    repeats = total - len(lines)
    assert repeats < wanted and 0.9 * (wanted - repeats) <= found - repeats <= wanted - repeats


def test_phrases_equal_plain_counts(spark):
    rnd = random.Random(4)
    few = ["the", "of", "new", "york", "city", "a-b", "é", "Bank", "BANK", "x\ty"]
    texts = ["".join(rnd.choice(few) + rnd.choice([" ", " ", " ", " ", ". ", "\n", ",", "\t "]) for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    rows = [(t, rnd.choice(["en", "fr", None])) for t in texts + [None, "", "new york city " * 3000]]
    counts, n = {}, Counter()
    for text, lang_ in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang_ or "und"] += len(w)
            counts.setdefault(lang_ or "und", Counter()).update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    wanted = []
    for name, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in often.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in often.items()):
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        wanted += [(name, i, p.decode(), -a, l, r, n[name], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:50], 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, code string")
    assert sorted(map(tuple, mine_phrases(docs, best=50).collect())) == sorted(wanted) and len(wanted) > 40
    assert mine_phrases(docs.limit(0)).count() == 0


def test_pairs_of_frequent_words_are_counted_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_PER_GROUP", 50)
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices("abcde", k=40)) for _ in range(60)]
    plain = Counter(tuple(w[i : i + k]) for w in map(str.split, texts) for k in (2, 3, 4) for i in range(len(w) - k + 1))
    words, found = phrases.count_phrases(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"), 5)
    spelled = dict(words.select("code", "word").collect())
    assert {tuple(spelled[c] for c in r["codes"]): r["n"] for r in found.collect()} == {p: a for p, a in plain.items() if a >= 5}


def test_signature_index_equals_all_pairs(spark, docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in collision_groups(docs).collect()}
    sets = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert collision_groups(docs.limit(0)).count() == 0
    twice = collision_groups(docs.unionByName(docs.where("doc_id < 9")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert {r["doc_id"]: r["component_id"] for r in twice.collect() if r["doc_id"] is not None} == {i: c for i, (_, c, _) in got.items()}


def test_signature_index_joins_a_large_chain_of_copies(spark, monkeypatch):
    """More near copies than fit a tile, each close to its neighbours only."""
    monkeypatch.setattr(near_duplicates, "TILE", 40)
    rnd = random.Random(8)
    word = words(rnd, 400)
    rows = [(i, " ".join(word[i : i + 100])) for i in range(300)] + [(1000 + i, " ".join(words(rnd, 100))) for i in range(50)]
    got = {r["doc_id"]: r["component_id"] for r in collision_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if i < 300 else i for i, _ in rows}


def merkle_tree(nodes):
    """Root of a list of digests, and the siblings of each on the way up."""
    steps, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    digest = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    while len(nodes) > 1:
        runs = [range(b, min(b + 16, len(nodes))) for b in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for i in own[j]:
                    steps[i].append(("".join(nodes[k] for k in run if k < j), "".join(nodes[k] for k in run if k > j)))
        nodes, own = [digest(*(nodes[j] for j in run)) for run in runs], [sum((own[j] for j in run), []) for run in runs]
    return nodes[0], steps


def test_manifest_equals_plain_trees_and_finds_changes(spark):
    sizes = {None: 1, "é": 17, "a": 300, "B": 16, "": 2}  # made up: a lone leaf, runs of one, three levels
    rows = [(i * 7, source, "en" if i % 3 else None, i if i % 4 else None, f"Text {i}" if i % 5 else None)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"found": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")), "digest": F.lit("x")})
    leaf = lambda r: hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r).encode()).hexdigest()
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: merkle_tree([leaf(r) for r in rows if r[1] == s]) for s in order}
    root, tops = merkle_tree([trees[s][0] for s in order])
    got = {r["doc_id"]: r for r in merkle_manifest(docs, "found").collect()}
    for s, top in zip(order, tops):
        for r, steps in zip([r for r in rows if r[1] == s], trees[s][1]):
            found = got[r[0]]
            assert (found["leaf"], found["subroot"], found["root"]) == (leaf(r), trees[s][0], root)
            assert [tuple(step) for step in found["steps"]] == steps + top
            assert found["verified"] == (r[0] % 2 == 1 or r[4] is None)
    assert merkle_manifest(docs.limit(0)).count() == 0
    odd = docs.limit(3).unionByName(docs.limit(3)).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    assert merkle_manifest(odd).where("verified").count() == 7


def test_edits_are_counted_up_to_a_limit():
    draw = random.Random(5)
    for _ in range(300):
        a = bytes(draw.choices(b"abcd ", k=draw.randint(60, 150)))
        b = bytearray(a)
        for _ in range(draw.randint(0, 25)):
            at = draw.randrange(len(b))
            b[at : at + draw.randint(0, 1)] = draw.choices(b"abcd ", k=draw.randint(0, 1))
        most = draw.randint(0, 25)
        found = fuzzy_lines.edits_up_to(a, bytes(b), most)
        assert min(found, most + 1) == min(edit_distance(a, bytes(b)), most + 1)


def test_edits_of_many_pairs_at_once_equal_single_ones():
    draw = random.Random(6)
    for most in (1, 4, 9, 250):
        x = [bytes(draw.choices(b"abcd ", k=draw.randint(10, 60))) for _ in range(200)]
        y = []
        for line in x:
            other = bytearray(line)
            for _ in range(draw.randint(0, 12)):
                at = draw.randrange(len(other))
                other[at : at + draw.randint(0, 1)] = draw.choices(b"abcd ", k=draw.randint(0, 1))
            y.append(bytes(other))
        near = [(a, b) for a, b in zip(x, y) if abs(len(a) - len(b)) <= most]
        limits = np.array([draw.randint(abs(len(a) - len(b)), most) for a, b in near])
        found = fuzzy_lines._few_edits(*map(list, zip(*near)), limits)
        assert found.tolist() == [edit_distance(a, b) <= k for (a, b), k in zip(near, limits)]


def test_fuzzy_lines_of_frequent_blocks_are_found(spark, monkeypatch):
    """More lines share a block than meet at once; the result stays, and few stages run."""
    rnd = random.Random(12)
    start = " ".join(words(rnd, 15))
    rows = [(i, start + " " + " ".join(words(rnd, 25))) for i in range(150)]
    rows += [(1000 + i, text + "s") for i, text in rows]  # made up: each line again with one more letter
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(fuzzy_lines, "TILE", 40)
    monkeypatch.setattr(near_duplicates, "TILE", 40)
    spark.sparkContext.setJobGroup("fuzzy lines", "")
    kept = {r["doc_id"] for r in remove_fuzzy_lines(docs).where("n_removed = 0").collect()}
    spark.sparkContext.setJobGroup("other", "")
    assert kept == set(range(150))
    told = spark.sparkContext.statusTracker()
    stages = {k for job in told.getJobIdsForGroup("fuzzy lines") for k in told.getJobInfo(job).stageIds}
    assert 0 < len(stages) < 110  # each leaves small files, which fill a disk where there are many partitions


def test_similar_lines_are_similar_in_either_order():
    draw = random.Random(8)
    for _ in range(300):
        words = draw.choices([b"an", b"the", b"then", b"a", b"hat"], k=30)
        other = [w for w in words if draw.random() > 0.06]
        other.insert(draw.randrange(20), draw.choice(words))
        a, b = b" ".join(words), b" ".join(other)
        near = edit_distance(a, b) <= 10
        assert fuzzy_lines._edits_within(a, b, 10) == fuzzy_lines._edits_within(b, a, 10) == near


def test_only_lines_with_partners_leave_their_texts(spark):
    lines = [f"{'abcdefghij'[i % 10]} {'xyz' * (i // 10 + 1)}".encode() for i in range(3000)]
    keys = [fuzzy_lines._line_key(line) for line in lines]
    maps = fuzzy_lines.line_filter(spark.createDataFrame([(k,) for k in [0, 32768, *keys[:200]]], "line long"))
    batch = pa.RecordBatch.from_pydict({"text": [b"\n".join(lines).decode(), None]})
    [found] = fuzzy_lines._wanted_lines(maps)([batch])
    passed = dict(zip(found["doc_id"].to_pylist(), found["text"].to_pylist()))
    assert [passed.get(k) for k in keys[:200]] == lines[:200]
    assert len(passed) < 200 + 2800 / 8


def test_word_hashes_take_little_memory():
    length = np.full(200_000, 10)
    data = np.tile(np.arange(97, 122, dtype=np.uint8), 80_000)
    tracemalloc.start()
    hashes = span_hashes(data, length)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(data)
    assert hashes[0] == span_hashes(data[:10], length[:1])[0] == hashes[-5] != hashes[1]


def test_edit_distance_equals_the_table():
    rnd = random.Random(0)
    for _ in range(300):
        a, b = (bytes(rnd.choices(b"abc", k=rnd.randint(0, 9))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert edit_distance(a, b) == row[-1]


def test_languages_are_told_on_held_out_texts(spark):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    model = lang.fit_language_model(data.where(~lang.held_out()))
    found = lang.identify_languages(data.where(lang.held_out()), model).join(data, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in lang.identify_languages(odd, model).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """A hundred made-up languages with one text each, beside two thousand texts of another."""
    rnd = random.Random(6)
    tongues = {f"l{k}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(20)] for k in range(101)}
    speak = lambda name: " ".join(rnd.choices(tongues[name], k=60))
    rows = [(speak("l0"), "l0") for _ in range(2000)] + [(speak(name), name) for name in tongues]
    model = lang.fit_language_model(spark.createDataFrame(rows, "text string, lang string").coalesce(2))
    new = spark.createDataFrame([(name, speak(name)) for name in tongues], "doc_id string, text string")
    assert dict(lang.identify_languages(new, model).select("doc_id", "lang_pred").collect()) == {name: name for name in tongues}


def test_components_equal_union_find(spark):
    rnd = random.Random(4)
    links = [(rnd.randrange(80), rnd.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 120)]
    root = {x: x for pair in links for x in pair}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {x: low if r == high else r for x, r in root.items()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {x: root[x] for x in linked}
