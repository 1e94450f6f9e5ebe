"""A hash tree over a table, with the proof of every row.

Rows are leaves, in ascending order within their group. Every sixteen neighbours become the digest of their
digests until one node, the group's subroot, is left; the subroots, in order of their groups, become the root
in the same way. Whoever trusts the root can check one row with the digests next to its path alone.

Digests are hexadecimal text of fixed width, so a level of the tree is one string: an aligned block of 256
nodes keeps its level as such a string, parents are digests of fixed-width substrings, and the siblings
of a node are the substrings on either side of it. The roots of the blocks are the nodes of the next, shorter
list, which goes the same way. No task holds more than a range of rows or a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import settled

WIDTH = 16  # children of a node
BLOCK = WIDTH**2  # nodes of a block, which spans two levels
DIGEST = 64  # characters
RANGE_ROWS = 200_000  # rows that one task puts in order


def leaf_hash(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings along its path."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests along a path as one text, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), "")


def _parents(level: Column) -> Column:
    run = WIDTH * DIGEST
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "")


def _beside(level: Column, place: Column) -> Column:
    """The other digests of a node's run, in front of it and behind it."""
    inside = place % WIDTH
    return F.struct(F.substring(level, (place - inside) * DIGEST + 1, inside * DIGEST).alias("before"),
                    F.substring(level, (place + 1) * DIGEST + 1, (WIDTH - 1 - inside) * DIGEST).alias("after"))


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``at``, their place within ``of``, and ``total``, the number of nodes there.

    Ranges of rows are sorted apart; the rows of earlier ranges are then added to each range's own numbers.
    """
    ranges = nodes.count() // RANGE_ROWS + 1
    placed = settled(nodes.repartitionByRange(ranges, "of", *order).sortWithinPartitions("of", *order)
                     .withColumn("n", F.monotonically_increasing_id()).withColumn("range", F.shiftright("n", 33)))
    runs = placed.groupBy(F.col("of").alias("run_of"), F.col("range").alias("run_range")).agg(F.count("*").alias("size"), F.min("n").alias("first"))
    group = Window.partitionBy("run_of")
    runs = runs.withColumn("total", F.sum("size").over(group)).withColumn("before", F.sum("size").over(group.orderBy("run_range")) - F.col("size"))
    return (placed.join(runs, F.expr("range = run_range and of <=> run_of"))
            .select("of", (F.col("n") - F.col("first") + F.col("before")).alias("at"), "total", "hash", "row"))


def _proved(nodes: DataFrame, grouped: bool) -> DataFrame:
    """``of``, ``at``, ``row``, ``subroot``, ``root`` and ``path`` of each node, by blocks from below and back again."""
    longest = nodes.agg(F.max("total")).first()[0] or 0
    held = F.sort_array(F.collect_list(F.struct("at", "hash", "row")))
    blocks = nodes.groupBy("of", "total", F.floor(F.col("at") / BLOCK).alias("block")).agg(held.alias("held"))
    blocks = blocks.select("of", "total", "block", "held.row", F.array_join("held.hash", "").alias("level"))
    blocks = blocks.withColumn("upper", F.when(F.col("total") > 1, _parents(F.col("level"))).otherwise(F.col("level")))
    blocks = settled(blocks.withColumn("top", F.when(F.col("total") > WIDTH, _parents(F.col("upper"))).otherwise(F.col("upper"))))

    roots = blocks.select("of", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("hash"))
    if longest > BLOCK:
        above = _proved(roots.withColumn("row", F.lit(0)), grouped).drop("row")
    elif grouped:  # one block is left of each group: the subroots are the leaves of one more tree
        subroots = roots.select(F.lit(0).alias("of"), "hash", F.struct(F.col("of").alias("group"), F.col("hash").alias("subroot")).alias("row"))
        above = _proved(_numbered(subroots, ["row.group"]), False).select(
            F.col("row.group").alias("of"), F.lit(0).cast("long").alias("at"), "row.subroot", "root", "path")
    else:
        above = roots.select("of", "at", F.col("hash").alias("subroot"), F.col("hash").alias("root"),
                             F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    above = above.withColumnRenamed("of", "above_of").withColumnRenamed("at", "above_at")
    rows = blocks.join(above, F.expr("block = above_at and of <=> above_of"))
    levels = F.when(F.col("total") == 1, 0).when(F.col("total") <= WIDTH, 1).otherwise(2)
    rows = rows.select("of", "block", "level", "upper", "subroot", "root", "path", levels.alias("levels"), F.posexplode("row").alias("place", "row"))
    own = F.array(_beside(F.col("level"), F.col("place")), _beside(F.col("upper"), F.floor(F.col("place") / WIDTH).cast("int")))
    return rows.select("of", (F.col("block") * BLOCK + F.col("place")).alias("at"), "row", "subroot", "root",
                       F.concat(F.slice(own, F.lit(1), F.col("levels")), "path").alias("path"))


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
             group_col: str = "source", received: dict[str, str] | None = None) -> DataFrame:
    """Each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path``, the siblings on its way to the root.

    ``columns`` are what a leaf covers. ``received`` names columns to take in place of some of them, such as the
    text that a reader of the data holds; ``received_leaf`` is the digest of the row with those, and leads to
    the same root (see :func:`folded`) only if nothing differs. Without it both leaves are equal.

    Rows are in order of ``id_col``, nulls first, and of their digests where ids repeat; groups are in order of
    their bytes, null first. Repeated rows are leaves of their own. A table without rows has no root.
    """
    held = {**{c: c for c in columns}, **(received or {})}
    leaf, again = leaf_hash([F.col(c) for c in columns]), leaf_hash([F.col(held[c]) for c in columns])
    rows = docs.select(F.col(group_col).alias("of"), F.col(id_col).alias("id"), leaf.alias("hash"), again.alias("again"))
    rows = settled(rows).select("of", "hash", F.struct("id", F.col("hash").alias("leaf"), "again").alias("row"))
    return _proved(_numbered(rows, ["row.id", "hash"]), True).select(
        F.col("row.id").alias("doc_id"), "row.leaf", F.col("row.again").alias("received_leaf"), "subroot", "root", "path")
