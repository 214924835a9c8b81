"""Landing CSV files: lenient typed reads, line-level parsing, malformed-line triage.

Files have a header line, then one reading per line. Parsing is lenient: a
field that does not fit its declared type becomes NULL and the row is kept,
fields beyond the declared six are ignored, and missing ones are NULL. The
schema is declared, never inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce.spec import CSV_TIMESTAMP_FORMAT, READING_SCHEMA

SOURCE_FILE = "source_file"

CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}

_INSTANT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType = READING_SCHEMA,
             mode: str = "PERMISSIVE") -> DataFrame:
    """Read landing CSV files (folders are searched recursively for ``*.csv``).

    Adds ``source_file``, the path of the file each row came from. ``mode``
    ``FAILFAST`` turns the first malformed line into an error instead.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", mode)
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Paths of the files under ``folder`` (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(F.col("path").alias(SOURCE_FILE))
    )


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each CSV file under ``folder`` yields when read; header-only files give 0."""
    counts = read_csv(spark, folder).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows_read"))
    files = list_files(spark, folder)
    return files.join(counts, SOURCE_FILE, "left").select(
        SOURCE_FILE, F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the CSV files under ``folder`` as ``file_path, line_no, line``.

    A file is one row while it is split into lines, so files must be of a size
    one task holds; landing files are one site group's day.
    """
    whole = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    return whole.select(
        "file_path",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def versions(landed: DataFrame, which: str = "latest") -> DataFrame:
    """Lines of one version per file path: the ``latest`` or ``first`` landed.

    ``landed`` has ``file_path, landed_at, line_no, line``; a version is the set
    of lines sharing a path and landing time.
    """
    pick = F.max("landed_at") if which == "latest" else F.min("landed_at")
    chosen = landed.groupBy("file_path").agg(pick.alias("landed_at"))
    return landed.join(chosen, ["file_path", "landed_at"], "left_semi")


def _body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_lines(lines: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """Typed readings from ``file_path, line_no, line`` rows, parsed as a CSV read would.

    The header (line 1) and empty lines are skipped. Every other column of
    ``lines`` (``file_path``, ``line_no``, ...) is kept, so each reading can be
    traced to its line.
    """
    body = _body(F.col("line"))
    data = lines.filter((F.col("line_no") > 1) & (body != ""))
    parsed = F.from_csv(body, schema.simpleString(), {"timestampFormat": CSV_TIMESTAMP_FORMAT, "mode": "PERMISSIVE"})
    carried = [c for c in lines.columns if c != "line"]
    return data.select(parsed.alias("_r"), *carried).select("_r.*", *carried)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the declared six-column reading schema.

    A data line is any line after the header that is not empty once one
    trailing carriage return is removed. It is malformed when it does not have
    exactly six fields, or a non-empty field fails its type: an instant written
    exactly ``yyyy-MM-dd HH:mm:ss``, a BIGINT, an INT, then three decimal
    numbers (``1e2`` is one) or ``NaN``. Fields are taken apart by the CSV parser that reads the
    files, so quotes mean here what they mean there.
    """
    body = _body(F.col("line"))
    texts = ", ".join(f"f{i} string" for i in range(6))
    fields = F.from_csv(body, f"{texts}, misfit string", {"columnNameOfCorruptRecord": "misfit"})
    f = [F.coalesce(F.col(f"_f.f{i}"), F.lit("")) for i in range(6)]

    def bad(i: int, ok: Column) -> Column:
        return (f[i] != "") & ~ok

    instant_ok = f[0].rlike(_INSTANT) & F.try_to_timestamp(f[0], F.lit(CSV_TIMESTAMP_FORMAT)).isNotNull()
    site_ok = f[1].rlike(_INTEGER) & f[1].try_cast("bigint").isNotNull()
    turbine_ok = f[2].rlike(_INTEGER) & f[2].try_cast("int").isNotNull()
    problems = F.col("_f.misfit").isNotNull() | body.endswith("\r") | bad(0, instant_ok) | bad(1, site_ok) | bad(2, turbine_ok)
    for i in (3, 4, 5):
        problems = problems | bad(i, f[i].rlike(_DECIMAL) | (f[i] == "NaN"))
    return (
        lines.filter((F.col("line_no") > 1) & (body != ""))
        .withColumn("_f", fields)
        .filter(problems)
        .select("file_path", "line_no", "line")
    )

