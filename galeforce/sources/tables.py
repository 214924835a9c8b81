"""Reading input tables and writing catalog tables: overwrite, append, upsert.

Tables are Parquet tables in the session catalog. Without a transactional
table format, upserts rewrite only the date partitions a batch touches
(dynamic partition overwrite), so the cost of a daily increment is bounded by
the days it covers, not by the table's size.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galeforce.session import stored as materialised
from galeforce.spec import RAW_COLUMNS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings table with all its columns."""
    return read_input(spark, data_dir, "turbine_readings")


def scan_table(spark: SparkSession, table: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Read a catalog table by name and project ``columns`` (pruned at the scan)."""
    return spark.table(table).select(*columns)


def ensure_namespace(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the table's namespace if it does not exist yet."""
    parts = table.split(".")
    if len(parts) < 2:
        return
    namespace = ".".join(parts[:-1])
    if location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def _parts(table: str) -> tuple[str, str]:
    namespace, _, name = table.rpartition(".")
    return f"{namespace}." if namespace else "", name


#: Versions that this process has published under each name, oldest first, each with the time it was replaced.
_published: dict[str, list[tuple[str, float]]] = {}


def overwrite_table(df: DataFrame, table: str, keep_seconds: float = 3600) -> DataFrame:
    """Replace the table's rows and schema; creates namespace and table on demand.

    ``table`` is a view of a stored version. All rows are written to a new version
    first, and then the view is switched to it in one step of the catalog. Readers
    therefore find a complete table at any time, the old one or the new one, also
    after a crash at any point. Running it again with the same rows leaves the same
    content.

    A replaced version stays for readers that have started on it. Once it has been
    out of use for ``keep_seconds``, the next replacement by the same process drops
    it. Versions left by other processes are never touched; see
    :func:`unused_versions`.

    A plain table that already has the name becomes the first version. That is the
    only replacement in which the name is missing for a moment.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    namespace, name = _parts(table)
    version = f"{namespace}{name}_version_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(version)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {table} RENAME TO {namespace}{name}_version_{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {version}")
    now = time.monotonic()
    made = [(old, min(replaced, now)) for old, replaced in _published.get(table, [])]
    for old, replaced in made:
        if now - replaced >= keep_seconds:
            spark.sql(f"DROP TABLE IF EXISTS {old}")
    _published[table] = [(old, replaced) for old, replaced in made if now - replaced < keep_seconds] + [(version, math.inf)]
    return spark.table(table)


def unused_versions(spark: SparkSession, table: str) -> list[str]:
    """Stored versions of an overwritten table that its name doesn't lead to, for whoever tidies the storage."""
    namespace, name = _parts(table)
    tables = spark.sql(f"SHOW TABLES {'IN ' + namespace[:-1] if namespace else ''} LIKE '{name}_version_*'").collect()
    current = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    return sorted(namespace + row.tableName for row in tables if row.tableName not in current)


#: Files that one write adds at most to a partition of up to 512 MB; larger ones get more.
FILES_PER_PARTITION = 8


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Bring each partition's rows together, so that a write makes few files.

    A large partition is cut into several tasks. Neighbouring rows stay together, which
    keeps series packed well.
    """
    return df.hint("rebalance", partition_col)


def _widen(spark: SparkSession, table: str, incoming: T.StructType) -> list[str]:
    """Add to ``table`` the columns of ``incoming`` it lacks; return its columns."""
    existing = spark.table(table).schema
    names = {f.name for f in existing.fields}
    added = [f for f in incoming.fields if f.name not in names]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [f.name for f in spark.table(table).schema.fields]


INGEST_BATCH = "_ingest_batch"


def append_table(df: DataFrame, table: str, batch_tag: str | None = None) -> None:
    """Append rows by column name; the table is created on first use.

    Columns the batch brings that the table lacks are added to the table, and
    columns the batch lacks are written as NULL. Nothing is de-duplicated.

    With ``batch_tag`` the table is partitioned by ``_ingest_batch`` and the
    rows are written to the partition named by the tag, replacing whatever an
    earlier attempt with the same tag wrote: re-running a batch after a crash
    does not duplicate it. Appends without a tag to such a table get a fresh
    tag of their own.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    if batch_tag is not None:
        df = df.withColumn(INGEST_BATCH, F.lit(batch_tag))
    if not spark.catalog.tableExists(table):
        writer = df.write.format("parquet")
        if batch_tag is not None:
            writer = writer.partitionBy(INGEST_BATCH)
        writer.saveAsTable(table)
        return
    partitioned = INGEST_BATCH in {c.name for c in spark.catalog.listColumns(table) if c.isPartition}
    if partitioned and INGEST_BATCH not in df.columns:
        df = df.withColumn(INGEST_BATCH, F.lit(f"append-{uuid.uuid4().hex}"))
    columns = _widen(spark, table, df.drop(INGEST_BATCH).schema)
    types = {f.name: f.dataType for f in spark.table(table).schema.fields}
    aligned = df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in columns]
    )
    if partitioned:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        aligned.write.insertInto(table, overwrite=True)
    else:
        aligned.write.insertInto(table)
    spark.catalog.refreshTable(table)


def batch_partition(batch_tag: str) -> str:
    """The SQL that names a batch's partition."""
    text = batch_tag.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION ({INGEST_BATCH} = '{text}')"


def clear_batch(spark: SparkSession, table: str, batch_tag: str) -> None:
    """Leave a batch without rows, where an attempt that broke off may have written some."""
    if spark.table(table).where(F.col(INGEST_BATCH) == batch_tag).isEmpty():
        return
    nothing = spark.createDataFrame([], spark.table(table).drop(INGEST_BATCH).schema)
    spark.sql(f"INSERT OVERWRITE {table} {batch_partition(batch_tag)} SELECT * FROM {{nothing}}",
              nothing=nothing)
    spark.catalog.refreshTable(table)


def _keys_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (left[k] == right[k])
    return cond


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null keys occurring more than once."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.filter(present).groupBy(*keys).count().filter(F.col("count") > 1)


def upsert_table(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_col: str,
    partition_value: Column | None = None,
) -> DataFrame:
    """Insert or replace whole rows by key; never deletes.

    The table is partitioned by ``partition_col`` (computed from
    ``partition_value`` when given; the key must determine it). The first call
    creates the table from ``source``. Later calls rewrite only the partitions
    in which a stored row is replaced: the stored rows there whose key equals no
    source key, plus the source's rows. Rows of other partitions are added to what
    is there. Keys match by ``=``, so a row with a NULL key part
    never matches and is always inserted. A source repeating a non-null key is
    rejected with ``ValueError`` before anything is written.

    ``source`` should be materialised (for example with ``checkpoint()``)
    because it is read twice.
    """
    spark = source.sparkSession
    if partition_value is not None:
        source = source.withColumn(partition_col, partition_value)
    if repeated_keys(source, keys).limit(1).count() > 0:
        raise ValueError(f"upsert into {table}: source repeats a key of {list(keys)}")
    ensure_namespace(spark, table)
    if not spark.catalog.tableExists(table):
        by_partition(source, partition_col).write.format("parquet").partitionBy(partition_col).saveAsTable(table)
        return spark.table(table)
    stored = spark.table(table)
    columns = stored.columns
    source = source.select(*columns)
    # The touched partition values (days of the batch) are few; listing them
    # lets the scan of the stored table prune every other partition.
    touched = [r[0] for r in source.select(partition_col).distinct().collect()]
    part = F.col(partition_col)
    wanted = part.isin([v for v in touched if v is not None])
    if None in touched:
        wanted = wanted | part.isNull()
    in_touched = stored.filter(wanted).select(*dict.fromkeys([partition_col, *keys]))
    source_keys = source.select(*keys)
    replaced = in_touched.join(source_keys, _keys_equal(in_touched, source_keys, keys))
    rewritten = [r[0] for r in replaced.select(in_touched[partition_col]).distinct().collect()]
    changed = F.coalesce(part.isin(rewritten), F.lit(False))
    if rewritten:
        before = stored.filter(changed)
        kept = before.join(source, _keys_equal(before, source, keys), "left_anti")
        content = kept.unionByName(source.filter(changed)).select(*columns)
        by_partition(content, partition_col).write.insertInto(table, overwrite=True)
    by_partition(source.filter(~changed), partition_col).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def new_records(df: DataFrame, table: str, keys: Sequence[str], partition_col: str | None = None,
                partition_value: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals no key stored in ``table`` (all rows if it is absent).

    NULL key parts never equal anything, so such rows are always new. When the
    table is partitioned by ``partition_col`` and ``partition_value`` computes
    it from a row's key, only the stored partitions the batch touches are read.

    Keys alone are compared, and the new ones are kept in the shared folder. The result
    therefore stays the same when the table changes.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return df
    stored = spark.table(table)
    if partition_col is not None and partition_value is not None:
        touched = [r[0] for r in df.select(partition_value.alias("_p")).distinct().collect() if r[0] is not None]
        stored = stored.filter(F.col(partition_col).isin(touched))
    stored, given = stored.select(*keys), df.select(*keys)
    new = materialised(given.join(stored, _keys_equal(given, stored, keys), "left_anti"), "new-keys")
    same = F.lit(True)
    for k in keys:
        same = same & df[k].eqNullSafe(new[k])
    return df.join(new, same, "left_semi")


def fresh_namespace(spark: SparkSession, label: str) -> str:
    """Create a new, empty namespace stored under the shared folder; return its name."""
    from galeforce.session import scratch_path

    location = scratch_path(spark, label)
    name = f"{label}_{location.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def register_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet files as an external catalog table."""
    ensure_namespace(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet")
