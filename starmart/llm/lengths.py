"""Token counts of a corpus for every context limit, from one exact histogram.

Texts are encoded once and only their lengths are counted. What a context limit does to the corpus (how many
documents it cuts, how many tokens remain) then follows from sums over longer documents, which are computed
for all lengths at once. Bands of lengths are summed first, so no task orders the whole histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.bytepairs import PATTERN, read_ranks
from starmart.llm.storage import settled

BAND = 1024


def length_histogram(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``documents``, the number of rows whose whole text has so many tokens.

    ``ranks`` is a rank file of the tiktoken library that every machine can open. Null texts have no tokens.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
        for batch in batches:
            found = [len(encoding.encode_ordinary(t)) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["n_tokens"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(measure, "n_tokens long")
            .groupBy("n_tokens").agg(F.count("*").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each length in the histogram does to the corpus.

    ``n_tokens`` is the limit and ``documents`` have just that length. ``documents_from`` and ``tokens_from``
    count the documents of at least that length and their tokens; ``truncated_total`` is what remains of
    all tokens when longer documents are cut there; ``quantile`` is the share of documents that fit.
    """
    # Stored, as it is read twice and takes an encoded corpus to compute.
    rows = settled(histogram).select("n_tokens", "documents", F.floor(F.col("n_tokens") / BAND).alias("band"),
                            (F.col("n_tokens") * F.col("documents")).alias("tokens"))
    later = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    everything = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = bands.select("band", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in "dt"),
                         *(F.sum(c).over(everything).alias(f"all_{c}") for c in "dt"))
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return (rows.join(bands, "band")
            .withColumn("documents_from", F.sum("documents").over(longer) + F.col("later_d"))
            .withColumn("tokens_from", F.sum("tokens").over(longer) + F.col("later_t"))
            .select("n_tokens", "documents", "documents_from", "tokens_from",
                    (F.col("all_t") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_total"),
                    (1 - (F.col("documents_from") - F.col("documents")) / F.col("all_d")).alias("quantile")))


def total_within(limits: DataFrame, limit: int) -> int:
    """Tokens that remain when every document is cut at ``limit``, from the rows of :func:`context_limits`."""
    row = limits.where(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    if row:
        return row.truncated_total - (row.n_tokens - limit) * row.documents_from
    return limits.agg(F.max("truncated_total")).first()[0] or 0


def quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents do not exceed."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens")).first()[0]
