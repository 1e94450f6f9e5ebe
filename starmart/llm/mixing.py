"""Mixing sources to target weights.

Every source has a target of words. A source that must give more than it has is taken in complete epochs
first; what is left of its target is a weighted sample without replacement. Each document draws an
exponential key, divided by its quality weight, and the documents with the smallest keys are taken until
their sizes reach the budget. Keys come from a hash of the document's id, so reruns agree.

No source is sorted as a whole. Keys are numbers of 50 bits. Their first ten bits put a source's documents
into a thousand ranges; prefix sums over the ranges tell in which one the budget ends, and only that one is
looked at more closely, by the next ten bits, until few documents are left to order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import settled

KEY_BITS = 50
RANGE_BITS = 10
FEW_SOURCES = 100_000  # rows of a few numbers each, so a broadcast stays within some MB
LEVELS = 3  # a thousand million ranges: the last holds a handful of documents of any source


def word_count(text: Column) -> Column:
    """Words of a text: runs without spaces and control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def usual_word_length(text: Column, words: Column) -> Column:
    """A quality weight from 0.1 to 1: tables, code and clutter are far from six characters a word."""
    return F.when(words > 0, F.greatest(F.lit(0.1), 1 - F.abs(F.length(text) / words - 6) / 10)).otherwise(0.1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """``target`` of each ``source``, from its ``source_size``.

    Sources in ascending order, null last, get ``weights`` in turn and share ``total`` times the words of
    all. No target exceeds ``most`` times its source's size; the excess goes to the others by weight.
    Sources with the smallest size per weight reach their bound first, so prefix sums in that order find
    all bounded sources at once. The windows run over one row per source.
    """
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("bound", most * F.col("source_size")).withColumn("ratio", F.col("bound") / F.col("weight"))
    every = Window.orderBy("ratio", "n").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("ratio", "n").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("ratio", "n").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = ranked.withColumn("level", (total * F.sum("source_size").over(every) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
                               / F.sum("weight").over(onward))
    # The first source whose bound is not reached sets the words per weight of all that follow.
    shared = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "n", "level"))).over(every)
    ranked = ranked.withColumn("share", shared["level"]).withColumn("open", F.struct("ratio", "n") >= F.struct(shared["ratio"], shared["n"]))
    return ranked.select("source", "source_size", F.when(F.coalesce("open", F.lit(False)), F.col("share") * F.col("weight"))
                         .otherwise(F.col("bound")).cast("double").alias("target"))


def _row_hash(id_col: str, text_col: str, source_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col), F.lit("source"), F.col(source_col))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: Column | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns, per row of ``docs``: ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (both of its
    source), ``taken``, a multiple of ``size``: once per complete epoch, once more if it is sampled, and
    ``row_hash``, by which :func:`repeat_by_mix` finds the row again.
    ``quality`` is a positive weight, by default :func:`usual_word_length`. The sample ends at the
    document whose inclusion leaves the source nearest its target. Null and empty texts have size 0; rows
    without an id draw their keys from their text. Repeated rows share their fate.
    """
    text, size = F.col(text_col), word_count(F.col(text_col))
    drawn = F.xxhash64(F.lit("mix"), F.col(id_col).cast("long"), F.when(F.col(id_col).isNull(), text)).cast("double") / 2.0**64 + 0.5
    if quality is None:
        quality = usual_word_length(text, size)
    exponential = -F.log(F.greatest(drawn, F.lit(1e-18))) / quality
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), size.alias("size"), F.col(source_col).alias("source"),
                       exponential.alias("drawn"), _row_hash(id_col, text_col, source_col).alias("row_hash"))
    rows = rows.select("doc_id", "size", "source", "row_hash", F.floor(F.col("drawn") / (1 + F.col("drawn")) * (1 << KEY_BITS)).alias("key"))
    rows = settled(rows)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = settled(targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))

    # Range by range, find where each source's budget ends.
    ends, bits = sources.select("source", "budget", F.lit(0).cast("long").alias("range")), KEY_BITS
    for _ in range(LEVELS):
        ranges = _within(rows, ends, bits).groupBy("source", "budget", F.shiftright("key", bits - RANGE_BITS).alias("range")).agg(
            F.sum("size").alias("size"))
        until = Window.partitionBy("source").orderBy("range")
        ranges = ranges.withColumn("before", F.sum("size").over(until) - F.col("size")).where("before <= budget")
        last = ranges.groupBy("source").agg(F.max(F.struct("range", "before", "budget")).alias("x"))
        ends, bits = settled(last.select("source", (F.col("x.budget") - F.col("x.before")).alias("budget"), "x.range")), bits - RANGE_BITS

    # Equal keys are repeated rows; they go together.
    left = _within(rows, ends, bits).groupBy("source", "budget", "range", "key").agg(F.sum("size").alias("size"))
    until = Window.partitionBy("source").orderBy("key")
    left = left.withColumn("fits", F.sum("size").over(until) - F.col("size") / 2 <= F.col("budget"))
    cut = left.groupBy("source").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), F.shiftleft(F.max("range"), bits) - 1).alias("cut"))
    sources = settled(sources.join(cut.withColumnRenamed("source", "of"), F.expr("source <=> of"), "left").drop("of"))
    if sources.count() <= FEW_SOURCES:  # a large source is then not gathered in one task
        sources = F.broadcast(sources)
    sampled = F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("int")
    return (rows.join(sources.withColumnRenamed("source", "of"), F.expr("source <=> of"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("epochs") + sampled)).cast("long").alias("taken"), "row_hash"))


def _within(rows: DataFrame, ends: DataFrame, bits: int) -> DataFrame:
    """The documents with words whose keys lie in their source's range in ``ends``."""
    ends = ends.withColumnRenamed("source", "of")
    return rows.where("size > 0").join(ends, F.expr(f"source <=> of and shiftright(key, {bits}) = range")).drop("of")


def repeat_by_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, from the rows of :func:`mix_sources`.

    Rows are told apart by id, text and source, so those without an id take part. Rows without words can't
    be taken and go.
    """
    times = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("__id"), F.col("row_hash").alias("__of")).agg(
        F.max(F.expr("taken div size")).cast("int").alias("__times"))
    same = (F.col("__row") == F.col("__of")) & F.col(id_col).cast("long").eqNullSafe(F.col("__id"))
    named = docs.withColumn("__row", _row_hash(id_col, text_col, source_col))
    return named.join(times, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)
