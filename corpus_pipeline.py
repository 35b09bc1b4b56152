"""From raw documents to token ids: five stages, each over all that the one before it kept.

The stages up to the last return the columns of ``documents``. ``run`` stores what each stage
returns in the shared folder of the session, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm import contamination, quality, simhash, site_lines, word_bpe
from lakeside.session import new_folder
from lakeside.sources.tables import read_table


def reject_outliers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text statistics are usual for their language and source."""
    return quality.keep_usual(docs)


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the lines that many documents of their source share."""
    cleaned = site_lines.drop_boilerplate(docs, count_column=None)
    return cleaned.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_words(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's id, number of tokens and token ids (little-endian unsigned 32-bit integers)."""
    return word_bpe.encode(docs, word_bpe.read_definition()).select(
        F.col("doc").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", reject_outliers),
    ("line dedup", drop_site_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode_words),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
