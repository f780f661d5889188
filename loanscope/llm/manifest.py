"""A Merkle manifest of a collection: hash trees for each source, proofs, and later verification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.shared import stored

#: Columns that a leaf covers, in order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes under one parent.
FAN = 16
#: Neighbouring nodes that share a window; a multiple of FAN, so no run is cut.
BLOCK = 256 * FAN


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Digest of the covered columns: `-` for null, else the length in bytes, a colon and the value."""
    parts = []
    for name in COVERED:
        value = columns[name].cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return sha256(F.concat(*parts))


def placed(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """nodes with tree (a number for each group, in the order of the groups), n (its nodes) and place (from 0).

    Rows are dealt to tasks by ranges of the whole order, so a group that holds most of them
    is spread; only the sizes of the pieces of groups are added up.
    """
    order = [group, *(c for c in order if c != group)]
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered").withColumn("part", F.shiftright("at", 33))
    pieces = ordered.groupBy("part", F.col(group).alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("of")
    before = F.sum("size").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        F.col("part").alias("in"), "of", "first", F.coalesce(before, F.lit(0)).alias("before"),
        F.sum("size").over(whole).alias("n"), F.min("first").over(whole).alias("tree"),
    )
    joined = ordered.join(pieces, (F.col("part") == F.col("in")) & F.col(group).eqNullSafe(F.col("of")))
    return joined.select(*nodes.columns, "tree", "n", (F.col("before") + F.col("at") - F.col("first")).alias("place"))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """nodes with left and right: the digests of the other nodes of their run, joined in order."""
    window = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % FAN
    length = F.least(F.lit(FAN), F.col("n") - F.col("place") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FAN - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FAN)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, from the leaves up; a tree ends at the level where it has one node.

    The first node of each run, with the siblings to its right, makes the parent.
    """
    found = [nodes.select("tree", "n", "place", "digest")]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        firsts = with_siblings(found[-1].where("n > 1")).where(F.col("place") % FAN == 0)
        found.append(stored(firsts.select(
            "tree", F.ceil(F.col("n") / FAN).alias("n"), (F.col("place") / FAN).cast("long").alias("place"),
            sha256(F.concat("digest", "right")).alias("digest"),
        ), "nodes"))
        most = -(-most // FAN)
    return found


def with_proof(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """nodes with subroot and steps, the siblings on the way up, from the tables of what lies above.

    above has tree, place, subroot and steps of the nodes of the next level, and of each
    tree's last node at place -1.
    """
    above = above.select(F.col("tree").alias("of"), F.col("place").alias("parent"), "subroot", F.col("steps").alias("rest"))
    up = F.when(F.col("n") == 1, -1).otherwise(F.floor(F.col("place") / FAN))
    own = F.array(F.struct("left", "right"))
    steps = F.when(F.col("n") == 1, F.col("rest")).otherwise(F.concat(own, "rest"))
    joined = with_siblings(nodes).join(above, (F.col("tree") == F.col("of")) & (up == F.col("parent")))
    return joined.select(*nodes.columns, "subroot", steps.alias("steps"))


def proofs(upper: list[DataFrame], last: DataFrame) -> DataFrame:
    """What lies above the leaves: `last` (tree, subroot, steps of the last nodes) and all levels in `upper`."""
    last = last.select("tree", F.lit(-1).cast("long").alias("place"), "subroot", "steps")
    down = lambda above, nodes: with_proof(nodes, above).select("tree", "place", "subroot", "steps").unionByName(last)
    return reduce(down, reversed(upper), last)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to along its steps."""
    return F.aggregate(steps, leaf, lambda digest, step: sha256(F.concat(step["left"], digest, step["right"])))


def proof_text(steps: Column) -> Column:
    """All siblings of a proof, level by level, from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def merkle_manifest(docs: DataFrame, found: str = "text") -> DataFrame:
    """Hash every row of docs into a tree and check the rows as they are now against its root.

    docs needs the columns COVERED and `found`, the text as it was found later (by default
    the same).  Within a source, rows are ordered by doc_id; runs of FAN nodes become one,
    level by level, until one is left, the subroot.  Subroots, ordered by source, lead to the
    root in the same way.  Returns doc_id, source, leaf, subroot, root, steps (the siblings
    left and right of the way up, from which anyone who knows the root can check a single
    row), folded_root (the root to which the found row leads) and verified.

    Nulls are hashed as such and come first; null sources form one source.  Repeated rows
    have leaves of their own, next to each other.  An empty table gives an empty manifest.
    """
    columns = {c: F.col(c) for c in COVERED}
    changed = F.when(~F.col(found).eqNullSafe(F.col("text")), leaf_digest(columns | {"text": F.col(found)}))
    hashed = docs.select("doc_id", "source", leaf_digest(columns).alias("digest"), changed.alias("changed"))
    leaves = placed(hashed, "source", ["doc_id", "digest", "changed"])
    leaves = stored(leaves, "leaves")
    sources = levels(leaves)
    subroots = reduce(DataFrame.unionByName, (level.where("n = 1") for level in sources))
    subroots = placed(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("source"), "digest"), "all", ["source"])
    top = levels(subroots)
    root = top[-1].where("n = 1").first()
    end = top[-1].where("n = 1").select("tree", F.col("digest").alias("subroot"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    tops = with_proof(subroots, proofs(top[1:], end)).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "steps")
    proven = with_proof(leaves, proofs(sources[1:], stored(tops, "subroots")))
    root = F.lit(root["digest"] if root else None).cast("string")
    result = proven.select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "steps",
        folded(F.coalesce("changed", "digest"), F.col("steps")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
