"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes it as
Parquet and gives it to the next one.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.decontamination import decontaminated
from mediaflow.llm.near_duplicates import without_near_duplicates
from mediaflow.llm.packing import pack_by_length, token_counts
from mediaflow.llm.quality import of_quality, train_quality
from mediaflow.llm.storage import written
from mediaflow.llm.token_files import tokenizer_file
from mediaflow.llm.toxicity import train_toxicity, without_toxic
from mediaflow.plans.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose statistics look like those that people labelled good."""
    return of_quality(docs, train_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic by the models of labelled text."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the benchmark passages that they held; their character counts follow."""
    clean = decontaminated(docs, read_table(spark, tables_dir, "benchmark"))
    count = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return clean.withColumn("n_chars", count)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training batches of the documents' token ranges."""
    return pack_by_length(token_counts(docs, tokenizer_file("word_bpe_49k.json"))).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, over the whole of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
