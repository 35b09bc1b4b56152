"""The operators as jobs over a folder of tables, with results that are easy to compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm import (
    byte_repeats, contamination, licenses, passages, quality, secret_links, simhash, site_lines, token_store, warc,
    word_bpe)
from lakeside.session import new_folder
from lakeside.sources.tables import read_table


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, a digest of them, and all spans."""
    found = secret_links.find_secrets(read_table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(list(secret_links.STRONG)))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("doc").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in secret_links.STRONG],
        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge(read_table(spark, tables_dir, "documents")).withColumnRenamed("doc", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages found elsewhere, and a digest of the rest."""
    found = passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings found elsewhere, and a digest of the rest."""
    found = byte_repeats.drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("content", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and list what a reader finds there."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, token_store.read_definition())
    return token_store.read_tokens(spark, path).select(
        F.col("doc").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def encoded_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and their decoded text, as digests."""
    definition = word_bpe.read_definition()
    found = word_bpe.decode(word_bpe.encode(read_table(spark, tables_dir, "documents"), definition), definition)
    return found.select(F.col("doc").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document holds which benchmark passage, and where."""
    found = contamination.find_passages(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many documents of its source share."""
    found = site_lines.drop_boilerplate(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_dropped", "text")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses and license notices in the documents, with their coverage and place."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("doc", "doc_id")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, and list what a reader finds there."""
    path = new_folder(spark, "archives")
    warc.write_pages(read_table(spark, tables_dir, "pages"), path)
    return warc.read_records(spark, path).select(
        warc.page_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of(F.col("refers_to")).cast("long").alias("refers_to"))
