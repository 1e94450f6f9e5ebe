"""From raw documents to token ids of a training mix.

Five stages follow each other: documents of low quality go, one document of each group of near-duplicates
stays, personal data is masked, sources are mixed to target weights, and what the mix takes is encoded.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bytepairs import encode_and_decode
from starmart.llm.mixing import mix_sources, repeat_by_mix
from starmart.llm.pii import mask_personal_data
from starmart.llm.queries import table, tokenizer_file
from starmart.llm.simhash import one_of_each_group
from starmart.llm.sitequality import good_documents
from starmart.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, from labels in the same folder."""
    return good_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs, shingle=4)


def mask(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources reach their target weights."""
    return repeat_by_mix(docs, mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them."""
    coded = encode_and_decode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [("quality classifier", keep_good), ("near-duplicates", drop_near_duplicates), ("personal data", mask),
          ("source mix", mix), ("byte-pair encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is kept in the session's shared folder."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
