"""Compaction: merge the small files that ingest leaves in a table of batches.

Every ingest run writes its rows to a partition of its own, in as many files as it
had tasks. Compaction writes the rows of such batches again, in few large files, and
then points each batch to its new files. Batches keep their names, so a batch that a
stream repeats after a crash still replaces its first attempt, and ingest goes on
from its checkpoint as if nothing had happened.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.session import configure
from galeforce.sources.tables import INGEST_BATCH, batch_partition

_FILE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def batch_files(spark: SparkSession, table: str) -> DataFrame:
    """Per batch of the table, its number of ``files`` and their ``bytes``. No column is read for it."""
    files = spark.table(table).select(
        INGEST_BATCH, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy(INGEST_BATCH).agg(F.count("path").alias("files"), F.sum("size").alias("bytes"))


def compact_batches(spark: SparkSession, table: str, file_bytes: int = 256 << 20) -> int:
    """Merge the files of every batch whose files are small on average; returns the number of batches.

    Small means less than an eighth of ``file_bytes``, the size to aim at. Rows keep
    all their values, and repeated rows stay repeated. Large batches are cut into several files,
    so no task gets a whole one.

    All new files are written before the first batch is switched, and each switch is one
    step of the catalog. A reader therefore finds every row exactly once at any time, also
    after a compaction that broke off; the next one does the rest. The old files stay where
    they are for readers that have started on them, and go when the table is dropped.
    Ingest must not run at the same time.
    """
    configure(spark)
    few_large = (F.col("files") == 1) | (F.col("bytes") >= F.col("files") * (file_bytes // 8))
    batches = [row[0] for row in batch_files(spark, table).where(~few_large).select(INGEST_BATCH).collect()]
    if not batches:
        return 0
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    target = f"{location.rstrip('/')}/_compacted-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(_FILE_SIZE)
    spark.conf.set(_FILE_SIZE, str(file_bytes))
    try:
        rows = spark.table(table).where(F.col(INGEST_BATCH).isin(batches)).hint("rebalance", INGEST_BATCH)
        # A second column with the batch's number names the folders, whatever characters a batch's name has.
        number = F.array_position(F.array(*map(F.lit, batches)), F.col(INGEST_BATCH))
        rows.withColumn("_number", number).drop(INGEST_BATCH).write.partitionBy("_number").parquet(target)
    finally:
        spark.conf.set(_FILE_SIZE, before)
    for number, batch in enumerate(batches, 1):
        spark.sql(f"ALTER TABLE {table} {batch_partition(batch)} SET LOCATION '{target}/_number={number}'")
    spark.catalog.refreshTable(table)
    return len(batches)
