"""Jobs over the corpus tables: ``job(spark, tables_dir) -> DataFrame``.

Input tables are ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding), each ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.decontamination import benchmark_hits
from mediaflow.llm.labelled import fold
from mediaflow.llm.lexical_search import ranked_search
from mediaflow.llm.license_scan import scan_licenses
from mediaflow.llm.near_duplicates import near_duplicates
from mediaflow.llm.packing import pack_by_length, token_counts
from mediaflow.llm.quality import score_quality, train_quality
from mediaflow.llm.repeated_passages import without_repeats
from mediaflow.llm.token_files import read_token_files, tokenizer_file, write_token_files
from mediaflow.llm.toxicity import score_toxicity, train_toxicity
from mediaflow.llm.url_rules import judge_urls
from mediaflow.llm.vector_search import top_k_products
from mediaflow.llm.warc_bundles import read_bundles, write_bundles
from mediaflow.plans.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, each ended by id 1, and index what the files hold."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=1)
    return read_token_files(files).withColumnRenamed("id", "doc_id")


def packed_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of all documents by token length, with the least padding that 16 buckets allow."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pack_by_length(counts).withColumnRenamed("id", "doc_id")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, threshold=0.85)
    return found.withColumnsRenamed({"id": "doc_id", "component": "component_id"})


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat ten-word windows of benchmark items, and of which items."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names them."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    named = F.filter("found", lambda x: x["mention"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(named, lambda x: x["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list the records that the archives hold."""
    records = read_bundles(write_bundles(read_table(spark, tables_dir, "pages")))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for evaluation."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(fold("doc_id", 3) != 1)))
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    found = top_k_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for evaluation."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_quality(docs, train_quality(docs, labels.where(fold("doc_id", 4) != 2)))
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match the words of each benchmark item best."""
    found = ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document an earlier one holds too, in passages of 50 bytes or more, and what remains."""
    found = without_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
