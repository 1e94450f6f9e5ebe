"""Streaming versions of the arrival jobs.

Each job reads arrival-record Parquet files as they appear in a folder (or match a glob), keeps its
progress in a checkpoint folder, and writes to a sink whose commits are tied to that progress:

* the fact append uses Spark's file sink, whose commit log makes each micro-batch land exactly once;
* running counts and latest versions are merged into keyed tables whose merge keeps the greater
  version, so replaying a micro-batch after a restart changes nothing;
* deduplication keeps a 32-byte digest of every record seen so far in the state store (no watermark:
  a repeat is dropped however late it comes), so the state grows with the distinct records. Set
  ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider for large streams.

The jobs run with the ``availableNow`` trigger: they process every file present, in micro-batches
bounded by bytes (so many small files share one), then stop. Run again later to pick up new files; a job stopped at any moment resumes
from its checkpoint without losing or repeating records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.operators.merge import KeyedTable
from starmart.plans.codebook import CodeBook
from starmart.plans.records.arrivals import amendment_order
from starmart.plans.warehouse.model import clean_fact


def exact_file_glob(path: str) -> str:
    """A glob matching only the file at ``path``; file stream sources watch folders or globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


BATCH_BYTES = 4 << 30


def read_arrival_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Arrival records from Parquet files under ``source`` (a folder or glob) as a stream.

    A micro-batch takes files up to about ``batch_bytes``, at least one.
    """
    return (spark.readStream.schema(schemas.schema_of(schemas.ARRIVALS_DDL))
            .option("maxBytesPerTrigger", batch_bytes).parquet(source))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge_into(table: KeyedTable):
    """A ``foreachBatch`` function that merges each micro-batch, computed once, into ``table``."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            table.merge(batch)
        finally:
            batch.unpersist()

    return merge


def stream_arrivals_to_fact(spark: SparkSession, source: str, codebook: CodeBook, fact_path: str,
                            checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Clean arriving records (rules of the batch fact) and append them to the day-partitioned
    fact at ``fact_path``; return the stored fact read back."""
    fact = clean_fact(read_arrival_stream(spark, source, batch_bytes), codebook)
    fact = fact.hint("rebalance", *schemas.FACT_PARTITION_COLUMNS)  # few files for each day
    query = (fact.writeStream.format("parquet").outputMode("append")
             .partitionBy(*schemas.FACT_PARTITION_COLUMNS)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(fact_path))
    _finish(query)
    return (spark.read.schema(schemas.schema_of(schemas.FACT_DDL)).parquet(fact_path)
            .select(*schemas.column_names(schemas.FACT_DDL)))


def stream_port_day_counts(spark: SparkSession, source: str, codebook: CodeBook, table_path: str,
                           checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running arrival counts per port and arrival day over cleaned records, late ones included.

    The aggregate runs in update mode without a watermark (no record is too late); each micro-batch
    merges the changed counts into a keyed table, keeping the larger count per key, which is the
    newer one because counts only grow.
    """
    fact = clean_fact(read_arrival_stream(spark, source, batch_bytes), codebook)
    counts = (fact.where(F.col("arrival_date").isNotNull())
              .groupBy("code_port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals")))
    table = KeyedTable(spark, table_path, ["code_port", "arrival_date"], [F.col("arrivals")])

    query = (counts.writeStream.outputMode("update").foreachBatch(_merge_into(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query)
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "code_port string, arrival_date date, arrivals bigint")
    return result


def stream_upsert_latest_records(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep the latest version of each record id in a keyed table as amendments arrive.

    The version rule is that of the batch merge (later file date, then later departure), so an older
    version arriving after a newer one changes nothing and the final table does not depend on the
    arrival order. A merge reads the files of a micro-batch again rather than keep its records in memory,
    where those of one compressed file can take gigabytes.
    """
    stream = read_arrival_stream(spark, source, batch_bytes)
    table = KeyedTable(spark, table_path, "cicid", amendment_order())

    def merge(batch: DataFrame, _batch_id: int) -> None:
        table.merge(batch)

    query = (stream.writeStream.outputMode("append").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query)
    result = table.read()
    if result is None:
        return spark.createDataFrame([], schemas.schema_of(schemas.ARRIVALS_DDL))
    return result


def stream_dedupe_records(spark: SparkSession, source: str, sink_path: str, checkpoint: str,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Pass each distinct record once, dropping later exact repeats however late they come.

    The state keeps a digest of each record, taken over all its columns. Doubles are compared by value:
    the digest takes -0.0 for 0.0, so a record is not passed twice for a sign bit. The first copy seen is
    the one written.
    """
    stream = read_arrival_stream(spark, source, batch_bytes)
    values = [F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name)).alias(f.name)
              if f.dataType.simpleString() == "double" else F.col(f.name) for f in stream.schema.fields]
    record = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    deduped = (stream.withColumn("_digest", F.unhex(F.sha2(record, 256))).dropDuplicates(["_digest"])
               .drop("_digest"))
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink_path))
    _finish(query)
    return spark.read.schema(schemas.schema_of(schemas.ARRIVALS_DDL)).parquet(sink_path)

