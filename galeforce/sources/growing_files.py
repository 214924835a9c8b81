"""Ingest of CSV files that grow: a file that lands again adds only its new lines.

The file stream of :mod:`galeforce.streaming.ingest` reads a path once and never
sees lines appended later. Here a small progress table remembers, for every path,
how many lines were read and which version of the file they came from. A run reads
only files that are new or replaced since, and from each only the lines beyond
those read before.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.session import configure, shared_dir
from galeforce.sources.csv import parse_lines
from galeforce.sources.tables import append_table, clear_batch, overwrite_table
from galeforce.spec import READING_SCHEMA

_VERSION = ["file_path", "modified", "bytes"]
_PROGRESS = "file_path string, modified timestamp, bytes long, lines_read int, run int"


def _file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Path, time of change and size of every CSV file under ``folder``; contents are not read."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
    )
    return listed.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("bytes"),
    )


def _unread_lines(spark: SparkSession, folder: str, changed: DataFrame, since: datetime.datetime) -> DataFrame:
    """``changed`` with each file's number of lines and, as an array, the lines beyond ``lines_read``.

    Only files changed at ``since`` or later are opened. A line break at the end of a
    file ends its last line and starts no new one.
    """
    texts = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("modifiedAfter", (since - datetime.timedelta(seconds=2)).strftime("%Y-%m-%dT%H:%M:%S"))
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    lines = F.when(F.col("value") != "", F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1))
    found = changed.join(texts, "file_path", "left").withColumn("lines", F.coalesce(lines, F.array().cast("array<string>")))
    return found.select(
        *_VERSION, "lines_read", F.size("lines").alias("lines_now"),
        F.slice("lines", F.col("lines_read") + 1, F.greatest(F.size("lines") - F.col("lines_read"), F.lit(0))).alias("unread"),
    )


def ingest_appended_lines(spark: SparkSession, folder: str, table: str, progress: str,
                          landing_date: datetime.date | None = None) -> int:
    """Append every line under ``folder`` that no earlier run has read; returns the number of readings added.

    ``table`` gets the typed readings with ``_source_file``, ``_source_line`` (the header
    is line 1), ``_ingested_at`` and ``landing_date`` (by default the current UTC day).
    ``progress`` names the table that remembers between runs how far each file was read.
    Both are created on demand.

    Headers and empty lines count as lines but give no reading. A line once read is not
    read again, even if its text has changed, and a file that became shorter adds nothing.
    A replaced file is recognised by its time of change or its size.

    A run that breaks off can be started again: its readings form one batch of the table,
    which the next run writes anew, because the progress is switched last and in one step.
    Runs over the same progress table must follow one another.
    """
    configure(spark)
    shared_dir(spark)
    run_at = datetime.datetime.now(datetime.timezone.utc)
    known = spark.table(progress) if spark.catalog.tableExists(progress) else spark.createDataFrame([], _PROGRESS)
    changed = (
        _file_versions(spark, folder)
        .join(known.select(_VERSION), _VERSION, "left_anti")
        .join(known.select("file_path", "lines_read"), "file_path", "left")
        .fillna(0, ["lines_read"])
        .checkpoint()
    )
    # The session's zone is UTC, so the text of an instant is its UTC time.
    since = changed.agg(F.date_format(F.min("modified"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    files = changed if since is None else _unread_lines(
        spark, folder, changed, datetime.datetime.fromisoformat(since)).checkpoint()
    if since is None:
        lines = spark.createDataFrame([], "file_path string, line_no int, line string")
    else:
        lines = files.select("file_path", "lines_read", F.posexplode("unread").alias("position", "line")).select(
            "file_path", (F.col("lines_read") + F.col("position") + 1).alias("line_no"), "line")
    readings = parse_lines(lines).select(
        *READING_SCHEMA.fieldNames(),
        F.lit(run_at).cast("timestamp").alias("_ingested_at"),
        F.col("file_path").alias("_source_file"),
        F.col("line_no").alias("_source_line"),
        F.lit(landing_date or run_at.date()).alias("landing_date"),
    )
    batch = f"{progress}-{run:09d}"
    added = readings.count()
    if added or not spark.catalog.tableExists(table):
        append_table(readings, table, batch_tag=batch)
    else:
        clear_batch(spark, table, batch)
    if since is not None:
        read = files.select(*_VERSION, F.greatest("lines_read", "lines_now").alias("lines_read"), F.lit(run).alias("run"))
        overwrite_table(known.join(read, "file_path", "left_anti").unionByName(read), progress)
    return added
