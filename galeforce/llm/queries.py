"""Ready-made corpus jobs over a folder of tables.

Each takes a session and a folder with ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and works on whole tables and whole
texts. Jobs that need a tokenizer read its file from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.llm import exact_dedup, near_dedup, packing, secret_scan, token_files, toxicity, url_rules, whitening
from galeforce.llm.common import id_remainder, stored
from galeforce.llm.decontamination import benchmark_overlap
from galeforce.llm.html_text import extract_main_text
from galeforce.llm.lexical_search import search_documents
from galeforce.llm.quality import score_quality, train_quality
from galeforce.llm.vector_search import nearest_neighbours
from galeforce.session import scratch_path

#: Action, host and path of the URL rules in force.
URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]
#: Score from which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    return token_files.token_round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document's toxicity; a quarter of the labels is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train_severity(docs, labels.where(~held_out))
    return toxicity.score_severity(docs, model).withColumn("held_out", held_out)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that looks like a secret, with the chance that it is one."""
    docs = table(spark, folder, "documents")
    candidates = stored(secret_scan.find_candidates(docs, secret_scan.common_words(docs)), "candidates")
    forest = secret_scan.train_forest(secret_scan.findings_from_context(candidates))
    return secret_scan.judge_candidates(candidates, forest)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of a power of two of tokens, store them by length, and describe each piece."""
    sequences = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2)
    packed = packing.write_buckets(sequences, scratch_path(spark, "sequences"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark text, whole or in moved parts."""
    return benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark text best."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 leading components, scaled to variance 1."""
    return whitening.whitened_vectors(table(spark, folder, "embeddings"))
