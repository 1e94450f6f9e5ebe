"""The corpus operators over the tables of a folder, with digests in place of texts and ids.

Each function reads ``documents.parquet`` (``embeddings.parquet``, ``labels.parquet``) below ``tables_dir``
whole. Tokenizer files come from the folder in the environment variable TOKENIZER_DIR, which every machine
must have at the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bytepairs import encode_and_decode
from starmart.llm.lengths import context_limits, length_histogram
from starmart.llm.mixing import mix_sources
from starmart.llm.nearest import best_matches
from starmart.llm.passages import drop_repeated_passages
from starmart.llm.pii import BASE, personal_data
from starmart.llm.rules import judge_quality
from starmart.llm.simhash import near_duplicates
from starmart.llm.sitequality import classify_quality
from starmart.llm.tokenfiles import read_token_files, write_token_files
from starmart.llm.warc import read_archives, write_archives
from starmart.llm.whitening import whiten
from starmart.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is(kind: str):
    return lambda span: span["kind"] == kind


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of those it keeps."""
    kept = drop_repeated_passages(table(spark, tables_dir, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that remain at every context limit."""
    return context_limits(length_histogram(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document."""
    return mix_sources(table(spark, tables_dir, "documents"), weights=(3, 1, 2), total=1.5, most=2.0).drop("row_hash")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from compact token files."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder, with_ids=False).select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return best_matches(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), shingle=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over each text and the joint verdict of all quality rules."""
    return judge_quality(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and places."""
    found = personal_data(table(spark, tables_dir, "documents")).select("doc_id", "spans")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in BASE]))
    counts = [F.size(F.filter("spans", _is(k.name))).cast("long").alias(f"n_{k.name}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good, from its text, its source and the language there."""
    return classify_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four components of most variance, scaled to variance one."""
    return whiten(table(spark, tables_dir, "embeddings"), count=4, scale=256)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives hold of each page, read back from them."""
    folder = new_run_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder, smallest=100)
    return read_archives(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "record_id")
