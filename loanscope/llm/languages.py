"""Language identification: the mixture of languages that explains a text's letter n-grams best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.letters import BITS, grams
from loanscope.llm.shared import stored
from loanscope.llm.words import SLICE_BYTES, Words, slices

#: Letters of an n-gram.
ORDER = 3
#: Share of each language's probability spread over all n-grams.  It is the same for rare and frequent
#: languages, so an n-gram that neither has seen favours none of them.
UNSEEN = 0.1
#: Languages whose n-grams a task counts in dense tables before it passes them on.
HELD = 64
#: Most languages weighed together for one text.
MOST_LANGUAGES = 4
UNDETERMINED = "und"


def _inner(words: Words) -> np.ndarray:
    """Whether each byte ends an n-gram of a word: its letters and the blank after them."""
    inner = words.solid.copy()
    inner[1:] |= words.solid[:-1]
    inner[words.offsets[:-1][words.offsets[:-1] < len(inner)]] = False
    return inner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and n-grams of each language in a partition."""
    counts: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(own[found])], ["lang", "gram", "n"])
        counts.clear()

    for batch in batches:
        for part, words in slices(batch, lead=" " * ORDER):
            codes, inner = grams(words.data, ORDER), _inner(words)
            names, langs = pd.factorize(part["lang"].to_pandas())
            of = np.repeat(names, np.diff(words.offsets))
            for k, lang in enumerate(langs):
                if len(counts) == HELD and lang not in counts:
                    yield from counted()
                own = counts.setdefault(lang, np.zeros((1 << BITS * ORDER) + 1, np.int64))
                own[:-1] += np.bincount(codes[inner & (of == k)], minlength=len(own) - 1)
                own[-1] += np.count_nonzero(names == k)
    yield from counted()


class LanguageModel:
    """Natural logarithm of each n-gram's probability in each language.

    Only n-grams that a language has are held, in order of n-gram: those of n-gram g are
    first[g] to first[g + 1], each with its language and what it has above `unseen`.
    """

    def __init__(self, languages: list[str], counts: pd.DataFrame) -> None:
        self.languages = languages
        counts = counts.sort_values(["gram", "language"])
        of, n = counts["language"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        size = 1 << BITS * ORDER
        share = n / np.bincount(of, n, minlength=len(languages))[of]
        self.unseen = np.float32(np.log(UNSEEN / size))
        self.first = np.searchsorted(counts["gram"].to_numpy(np.int64), np.arange(size + 1))
        self.language = of.astype(np.int32)
        self.above = np.log1p((1 - UNSEEN) * share * size / UNSEEN).astype(np.float32)

    def logs(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For one language after the other, the logarithms of the n-grams `codes`."""
        used = np.zeros(len(self.first) - 1, bool)
        used[codes] = True
        place = np.cumsum(used) - 1
        used = np.flatnonzero(used)
        n = self.first[used + 1] - self.first[used]
        at = np.arange(n.sum()) + np.repeat(self.first[used] - (np.cumsum(n) - n), n)
        table = np.full((len(self.languages), len(used)), self.unseen, np.float32)
        table[self.language[at], np.repeat(np.arange(len(used)), n)] += self.above[at]
        places = place[codes]
        for own in table:
            yield own[places]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the letter n-grams of every text with a language, however rare; docs needs text and lang."""
    texts = 1 << BITS * ORDER
    labelled = docs.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
    counts = labelled.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "grams")
    seen = [r["lang"] for r in counts.where(F.col("gram") < texts).select("lang").distinct().collect()]
    languages = sorted(seen)
    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")).cast("int") - 1
    learned = counts.where(F.col("gram") < texts).select(number.alias("language"), F.col("gram").cast("int"), F.col("n").cast("float"))
    return LanguageModel(languages, learned.where("language >= 0").toPandas())


def _mixtures(likely: np.ndarray, size: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each text's language shares, and the log-likelihood reached.

    likely: by language, the likelihood of each word relative to its best language; size:
    the words of each text; allowed: by language, whether each text may mix it.
    """
    share = (allowed / allowed.sum(axis=0)).astype(np.float32)
    begin = np.cumsum(size) - size
    for _ in range(rounds):
        joint = likely * np.repeat(share, size, axis=1)
        joint /= joint.sum(axis=0)
        share = np.add.reduceat(joint, begin, axis=1) / size.astype(np.float32)
    total = (likely * np.repeat(share, size, axis=1)).sum(axis=0)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30), dtype=np.float64), begin)


def _best_sets(likely: np.ndarray, size: np.ndarray, rounds: int) -> np.ndarray:
    """Language shares of each text within the set of the least penalised likelihood.

    More languages never lower the likelihood.  So where all together gain less over the
    best single one than a second language costs, the single one stays.
    """
    every = np.ones((len(likely), len(size)))
    share, most = _mixtures(likely, size, every, rounds)
    rank = np.argsort(np.argsort(-share, axis=0, kind="stable"), axis=0)
    share, reached = _mixtures(likely, size, rank < 1, 1)
    cost = np.log(size + 1)
    least = cost - reached
    open_ = np.flatnonzero(most - reached > cost)
    inside = np.zeros(len(size), bool)
    inside[open_] = True
    some = likely[:, np.repeat(inside, size)]
    for k in range(2, min(MOST_LANGUAGES, len(likely)) + 1 if len(open_) else 2):
        mixed, reached = _mixtures(some, size[open_], rank[:, open_] < k, rounds)
        better = k * cost[open_] - reached < least[open_]
        least[open_[better]] = (k * cost[open_] - reached)[better]
        share[:, open_[better]] = mixed[:, better]
    return share.T


def _predict(model, rounds: int):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        room = SLICE_BYTES * 16 // max(16, len(languages))  # memory grows with texts times languages
        for batch in batches:
            for part, words in slices(batch, lead=" " * ORDER, room=room):
                n = part.num_rows
                letters = np.add.reduceat(np.isin(words.data | 32, np.arange(97, 123)), words.offsets[:-1]) > 0
                for i in np.flatnonzero(~letters):
                    letters[i] = any(c.isalpha() for c in part["text"][i].as_py() or "")
                best = np.full(n, -1)
                score = np.zeros(n)
                mixed: list[list[tuple[str, float]]] = [[] for _ in range(n)]
                count = np.diff(words.first)
                use = np.flatnonzero(letters & (count > 0))
                if len(use) and languages:
                    inner = _inner(words)
                    codes = grams(words.data, ORDER)
                    chosen = np.isin(np.repeat(np.arange(n), count), use)
                    fit = np.stack([np.add.reduceat(np.where(inner, own, 0), words.start)[chosen] for own in model.value.logs(codes)])
                    likely = np.exp(np.maximum(fit - fit.max(axis=0), -60))
                    share = _best_sets(likely, count[use], rounds)
                    best[use], score[use] = share.argmax(axis=1), share.max(axis=1)
                    for i, own in zip(use, share):
                        mixed[i] = [(languages[k], float(own[k])) for k in np.flatnonzero(own > 0.01)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part[c] for c in part.schema.names if c != "text"),
                        pa.array([languages[k] if k >= 0 else UNDETERMINED for k in best], pa.string()),
                        pa.array(np.clip(score, 0, 1)),
                        pa.array(mixed, pa.map_(pa.string(), pa.float64())),
                    ],
                    [*(c for c in part.schema.names if c != "text"), "lang_pred", "score", "languages"],
                )

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, rounds: int = 12) -> DataFrame:
    """(doc_id, lang_pred, score, languages) for each row of docs (doc_id, text).

    Each word is taken to be written in one language.  Expectation-maximisation finds the
    shares of the languages in a text; of the likeliest sets of one, two and more
    languages, the one of the least penalised likelihood stays.  lang_pred is the language
    with the largest share (the first in alphabetic order if equal), score its share, and
    languages maps every language of the set to its share.  A text that is null or has no
    letter is `und` with score 0.  Only the text decides; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        _predict(shared, rounds), f"doc_id {kind}, lang_pred string, score double, languages map<string,double>"
    )


def held_out() -> Column:
    """A third of all documents, told by doc_id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~F.coalesce(held_out(), F.lit(False))))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")
