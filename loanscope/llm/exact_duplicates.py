"""Exact deduplication by content-defined chunks, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.shared import stored

#: A chunk ends after a blank that follows one of these letter pairs, when it is long enough;
#: both bounds are in characters.  So an edit moves only the chunk ends next to it.
SHORTEST, LONGEST = 512, 8192
CHUNK = rf"(?s).{{{SHORTEST},{LONGEST}}}?(?:[aeiou][dnrst] |\z)|.{{1,{LONGEST}}}"


def one_blank(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunked(docs: DataFrame) -> DataFrame:
    """docs with text_sha256 and chunks (hash, digest) instead of the text, in the text's order."""
    text = one_blank(F.col("text"))
    chunks = F.transform(
        F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
        lambda chunk: F.struct(F.xxhash64(chunk).alias("hash"), F.unhex(F.sha2(chunk.cast("binary"), 256)).alias("digest")),
    )
    return docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"), chunks.alias("chunks"))


def clashing_chunks(cut: DataFrame) -> DataFrame:
    """(hash, digests) for each short hash that several distinct chunks share: the digests in order."""
    distinct = cut.select(F.explode("chunks").alias("chunk")).select("chunk.hash", "chunk.digest").distinct()
    digests = F.sort_array(F.collect_set("digest"))
    return distinct.groupBy("hash").agg(digests.alias("digests")).where(F.size("digests") > 1)


def with_recipes(cut: DataFrame, clashes: DataFrame) -> DataFrame:
    """cut with its recipe, the ordered list of verified chunk identifiers.

    An identifier is the chunk's short hash and the rank of its digest among those that
    share the hash: nearly always 1, so hardly any row takes part in the join.
    """
    touched = (
        cut.select("row", F.posexplode("chunks").alias("place", "chunk"))
        .join(clashes, F.col("chunk.hash") == F.col("hash"))
        .select("row", "place", F.array_position("digests", F.col("chunk.digest")).alias("rank"))
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "rank"))).alias("ranks"))
    )
    recipe = F.transform(
        "chunks",
        lambda chunk, place: F.struct(chunk["hash"].alias("hash"), F.coalesce(F.element_at("ranks", place), F.lit(1)).alias("rank")),
    )
    return cut.join(touched, "row", "left").withColumn("recipe", recipe).drop("chunks", "ranks")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are equal up to the amount and kind of ASCII white space.

    docs needs doc_id and text; a null text counts as empty.  Returns, for each row, doc_id,
    keep_id (the least doc_id with that text), group_size, kept and text_sha256 (of the text
    with single spaces).  Of rows that repeat a doc_id and its text, all are kept or none.
    A null doc_id is never the one that stays beside others.  Other columns are not read.

    Texts are cut into chunks at places that their own letters choose.  Chunks get short
    identifiers, verified against SHA-256 digests; texts are equal if their ordered lists
    of identifiers are.  Only these lists are shuffled, never a text.
    """
    cut = stored(chunked(docs).withColumn("row", F.xxhash64("doc_id", "text_sha256")), "chunks")
    recipes = with_recipes(cut, clashing_chunks(cut)).withColumn("again", F.hash("recipe"))
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups.withColumn("again", F.hash("recipe")), ["recipe", "again"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact copies among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
