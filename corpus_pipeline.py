"""From raw documents to training sequences, in stages that each read what the one before kept.

Every stage takes the session, the documents and the folder of tables. A NULL text
counts as empty, and an empty table gives an empty result. Columns beyond ``doc_id``
and ``text`` pass through all stages but the last, whatever their names. Decisions are
made by doc_id: if rows share one, they go or stay together. Rows without a doc_id stay
until they are packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.llm.common import id_remainder, stored
from galeforce.llm.decontamination import benchmark_overlap
from galeforce.llm.exact_dedup import exact_duplicates
from galeforce.llm.near_dedup import near_duplicates
from galeforce.llm.packing import pack_documents
from galeforce.llm.quality import score_quality, train_quality
from galeforce.llm.queries import GOOD, table, tokenizer_file


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected; a NULL doc_id stays."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without a trusted document among the labels, all stay."""
    labels = table(spark, sf_dir, "labels").where(id_remainder(F.col("doc_id"), 4) != 2)
    return without(docs, score_quality(docs, train_quality(docs, labels)).where(F.col("score") < GOOD))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text. Empty texts are the same text, too."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its five-word runs.

    Texts without a word are in no group and stay.
    """
    return without(docs, near_duplicates(docs, percent=80).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text, whole or in moved parts. An empty benchmark drops none."""
    return without(docs, benchmark_overlap(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of a power of two of tokens. An empty text gives its end mark alone."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each one keeps is stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
