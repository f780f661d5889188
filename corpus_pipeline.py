"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, data_dir) and returns the documents that stay, with the
columns they came with; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.exact_duplicates import exact_duplicates
from loanscope.llm.languages import UNDETERMINED, fit_language_model, identify_languages
from loanscope.llm.mixing import mix_documents, text_form
from loanscope.llm.near_duplicates import near_duplicate_groups
from loanscope.llm.packing import pack_documents
from loanscope.llm.shared import stored


def _marked(docs: DataFrame) -> DataFrame:
    """docs with a mark for each row, since texts from several collections may share a doc_id or have none."""
    return docs.withColumn("_row", F.xxhash64(*docs.columns))


def _by_mark(docs: DataFrame) -> DataFrame:
    """docs as the operators see them: with each row's mark for its doc_id."""
    return _marked(docs).withColumn("doc_id", F.col("_row")).drop("_row")


def _only(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of docs whose mark is in marks (_row)."""
    return _marked(docs).join(marks, "_row", "left_semi").select(*docs.columns)


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language: not null, and with letters."""
    found = identify_languages(_by_mark(docs), fit_language_model(docs))
    return _only(docs, found.where(F.col("lang_pred") != UNDETERMINED).select(F.col("doc_id").alias("_row")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the least doc_id; of repeated rows one stays."""
    named = _marked(docs).withColumn("doc_id", F.struct("doc_id", "_row"))
    kept = exact_duplicates(named).where("kept").select("doc_id._row")
    return _marked(docs).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least doc_id."""
    groups = near_duplicate_groups(_by_mark(docs)).select(F.col("doc_id").alias("_row"), "component_id")
    named = _marked(docs).select("doc_id", "_row").join(groups, "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    return _only(docs, first.select("first._row"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with flatter shares of sources, languages and topics; scarce documents repeat."""
    drawn = mix_documents(_by_mark(docs).withColumn("topic", text_form(F.col("text")))).where("kept")
    times = drawn.select(F.col("doc_id").alias("_row"), F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias("_times"))
    times = times.dropDuplicates(["_row"])
    return _marked(docs).join(times, "_row").select(*docs.columns, F.explode("_times").alias("_time")).drop("_time")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, piece by piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", with_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
