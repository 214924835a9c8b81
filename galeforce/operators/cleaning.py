"""De-duplication, gap filling and outlier capping of sensor series.

Scale design. A series (one turbine) can hold a large share of all rows, so
no operator here partitions by the series alone. Work is partitioned by
*bucket* = (series, UTC day, time slice): the number of rows in a bucket is
bounded by the sensor's sampling rate, not by the size of the data set, and
``SeriesSpec.slices_per_day`` cuts the days of a very dense sensor finer.

* Filling runs a running-frame window inside each bucket, then carries values
  across days through a small per-bucket table (one row per series and day),
  windowed per series, and joined back on the bucket key. Only the small table
  is re-shuffled for that join.
* Capping needs each series' mean and sample deviation over all of its rows.
  They are merged from per-bucket moments (count, mean, M2) on the small table,
  the numerically stable way, and joined back on the bucket key.
* De-duplication alone is a grouped aggregate on the natural key, so exact copies
  and re-ingests collapse map-side before the shuffle. Before filling it runs
  inside the buckets instead, so the readings are shuffled and sorted once for both.

The bucket key is a non-null struct whose equality treats NULL fields as equal,
so a NULL turbine id or NULL day is a bucket of its own and joins need no
null-safe rewrite that would break the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.functions import bucket_key, day_slice, utc_day
from galeforce.operators.quality import nullify_out_of_range
from galeforce.spec import READINGS, SeriesSpec

DAY = "_day"
SLICE = "_slice"
BUCKET = "_bucket"
SERIES_MEAN = "series_mean"
SERIES_STD = "series_std"
BUCKET_COLUMNS = (DAY, SLICE, BUCKET)
_MIN_LONG = -(2**63)
#: Readings in a part of a table laid out by buckets, on average and at most.
ROWS_PER_PART = 2_000_000


def dedup_latest(df: DataFrame, spec: SeriesSpec = READINGS, order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per natural key: the one greatest in ``order``.

    ``order`` defaults to the lineage columns present (latest ingest, then
    greatest source file, then greatest source line). NULL key parts group
    together. Remaining ties are rows equal in the order columns; the greatest
    whole row wins, so the result is deterministic.
    """
    keys = list(spec.key)
    order = [c for c in (order if order is not None else spec.lineage) if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not order and not rest:
        return df.dropDuplicates(keys)
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def dedup_in_buckets(df: DataFrame, spec: SeriesSpec = READINGS, order: Sequence[str] | None = None,
                     newest_first: bool = False) -> DataFrame:
    """:func:`dedup_latest` for a frame that is filled next: partitioned by its buckets, whose columns stay.

    The rows of a bucket come out in order of time, so filling needs no sort of its
    own; ``newest_first`` suits a backward fill. Readings read from a table of
    :func:`store_in_buckets` are not shuffled again.
    """
    b = df if BUCKET in df.columns else with_bucket(df, spec).repartition(BUCKET)
    order = [c for c in (order if order is not None else spec.lineage) if c in df.columns]
    rest = [c for c in df.columns if c not in (*spec.key, *order, *BUCKET_COLUMNS)]
    within = Window.partitionBy(BUCKET)
    instant = F.coalesce(F.unix_micros(spec.time), F.lit(_MIN_LONG))
    # Copies of a reading are neighbours, the one to keep last, or first where the newest comes first.
    if newest_first:
        beside = F.lag(instant).over(within.orderBy(*[F.col(c).desc_nulls_last() for c in (spec.time, *order, *rest)]))
    else:
        beside = F.lead(instant).over(within.orderBy(*[F.col(c).asc_nulls_first() for c in (spec.time, *order, *rest)]))
    return b.withColumn("_beside", beside).where(~F.col("_beside").eqNullSafe(instant)).drop("_beside")


def store_in_buckets(df: DataFrame, table: str, spec: SeriesSpec = READINGS) -> DataFrame:
    """Write readings to a new table laid out by their buckets, so that they can be cleaned repeatedly after one shuffle.

    The table has as many parts as the session has shuffle partitions, or more if they
    would hold over ``ROWS_PER_PART`` readings: later steps sort each part in one task.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / ROWS_PER_PART))
    b = with_bucket(df, spec).repartition(parts, BUCKET)
    b.write.format("parquet").bucketBy(parts, BUCKET).saveAsTable(table)
    return df.sparkSession.table(table)


def with_bucket(df: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Add the UTC day and the (series, day) bucket key, unless already present."""
    if BUCKET in df.columns:
        return df
    out = df.withColumn(DAY, utc_day(spec.time))
    out = out.withColumn(SLICE, day_slice(spec.time, F.col(DAY), spec.slices_per_day))
    return out.withColumn(BUCKET, bucket_key(spec.series, F.col(DAY), F.col(SLICE)))


def drop_bucket(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET, DAY, SLICE)


def _null_in(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _carries(days: DataFrame, spec: SeriesSpec, n_measures: int, how: str) -> DataFrame:
    """Values carried into each bucket from the series' other days.

    ``_fwd`` is the last non-null value of an earlier day, ``_bwd`` the first
    non-null value of a later day, ``_head`` the series' first non-null value.
    The windows run over the small per-day table, partitioned by series.
    """
    asc = Window.partitionBy(*spec.series).orderBy(F.col(DAY).asc_nulls_first(), F.col(SLICE).asc_nulls_first())
    desc = Window.partitionBy(*spec.series).orderBy(F.col(DAY).desc_nulls_last(), F.col(SLICE).desc_nulls_last())
    earlier = asc.rowsBetween(Window.unboundedPreceding, -1)
    whole = asc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = desc.rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for i in range(n_measures):
        if how in ("forward", "impute"):
            cols[f"_fwd{i}"] = F.last(f"_last{i}", ignorenulls=True).over(earlier)
        if how == "impute":
            cols[f"_head{i}"] = F.first(f"_first{i}", ignorenulls=True).over(whole)
        if how == "backward":
            cols[f"_bwd{i}"] = F.last(f"_first{i}", ignorenulls=True).over(later)
    return days.withColumns(cols) if cols else days


def _merged_moments(days: DataFrame, spec: SeriesSpec, lead_value) -> DataFrame:
    """Series mean and sample deviation of the filled target, from bucket moments.

    Each bucket contributes the moments (``_n``, ``_mu``, ``_v``) of its rows
    filled from inside the bucket, plus ``_lead`` leading rows that all take
    the carried value ``lead_value``. Blocks are merged with Chan's formula on
    the small table. A series with a NULL key part gets no statistics.
    """
    whole = Window.partitionBy(*spec.series)
    n = F.col("_n").cast("double")
    lead = F.when(lead_value.isNotNull(), F.col("_lead")).otherwise(F.lit(0)).cast("double")
    v = F.coalesce(lead_value, F.lit(0.0))
    with_lead = days.withColumns({"_lv": v, "_ln": lead})
    total = F.sum(n + F.col("_ln")).over(whole)
    sums = F.sum(F.coalesce(n * F.col("_mu"), F.lit(0.0)) + F.col("_ln") * F.col("_lv")).over(whole)
    step = with_lead.withColumn("_total", total).withColumn(
        "_mean", F.when(F.col("_total") > 0, sums / F.col("_total"))
    )
    m2 = F.sum(
        F.coalesce(n * F.col("_v") + n * (F.col("_mu") - F.col("_mean")) ** 2, F.lit(0.0))
        + F.col("_ln") * (F.col("_lv") - F.coalesce(F.col("_mean"), F.lit(0.0))) ** 2
    ).over(whole)
    led = F.when(F.col("_ln") > 0, lead_value)
    lowest, highest = F.min(F.least("_lo", led)).over(whole), F.max(F.greatest("_hi", led)).over(whole)
    keyed = ~_null_in(spec.series)
    constant = lowest == highest  # merged means carry rounding noise; a constant series has none
    mean = F.when(constant, lowest).otherwise(F.col("_mean"))
    std = F.when(constant, F.lit(0.0)).otherwise(F.sqrt(m2 / (F.col("_total") - 1)))
    return step.withColumns(
        {
            SERIES_MEAN: F.when(keyed & (F.col("_total") > 0), mean),
            SERIES_STD: F.when(keyed & (F.col("_total") > 1), std),
        }
    )


def fill_bucketed(b: DataFrame, spec: SeriesSpec, how: str, measures: Sequence[str] | None = None,
                  n_std: float | Column | None = None, with_stats: bool = False, flag_capped: str | None = None) -> DataFrame:
    """Fill NULL measures of a bucketed frame, optionally capping the target.

    ``how`` is ``forward`` (latest earlier value), ``backward`` (earliest later
    value), ``impute`` (forward, then the series' first value for leading
    gaps) or ``none``. Rows are neither added nor removed and present values
    never change. With ``n_std`` the filled target is clamped to its series'
    mean ± ``n_std`` sample deviations; ``with_stats`` adds those statistics
    as ``series_mean`` and ``series_std`` instead. ``flag_capped`` names a
    boolean column added to say whether capping changed the row's target.

    One window pass inside each bucket feeds one per-bucket aggregate (the
    carried values and the target's moments); the small per-bucket table is
    windowed per series and joined back once. Grouping by the bucket reuses
    the window's partitioning, so the big data is shuffled once.
    """
    if how not in ("forward", "backward", "impute", "none"):
        raise ValueError(f"unknown fill direction {how!r}")
    moments = n_std is not None or with_stats
    if moments and how not in ("impute", "none"):
        raise ValueError("series statistics need an imputed or unfilled target")
    measures = list(measures or spec.measures)
    if moments and spec.target not in measures:
        measures.append(spec.target)

    t = F.col(spec.time)
    # The series and day columns travel inside the bucket struct and are
    # rebuilt from it at the end, so both consumers of the shuffle below (the
    # per-bucket aggregate and the final join) read the same columns and Spark
    # runs the shuffle once.
    core = b.drop(*spec.series, DAY, SLICE)
    others = [c for c in core.columns if c not in (BUCKET, spec.time, *measures)]
    if how == "none":
        local = core
        loc = {m: F.col(m) for m in measures}
    else:
        order = t.desc_nulls_last() if how == "backward" else t.asc_nulls_first()
        running = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        local = core.withColumns(
            {f"_loc{i}": F.last(m, ignorenulls=True).over(running) for i, m in enumerate(measures)}
        )
        loc = {m: F.col(f"_loc{i}") for i, m in enumerate(measures)}

    aggs = []
    if how != "none":
        instant = F.coalesce(F.unix_micros(t), F.lit(_MIN_LONG))
        for i, m in enumerate(measures):
            ordering = F.when(F.col(m).isNotNull(), instant)
            aggs.append(F.min_by(F.col(m), ordering).alias(f"_first{i}"))
            aggs.append(F.max_by(F.col(m), ordering).alias(f"_last{i}"))
    if moments:
        x = loc[spec.target]
        aggs += [F.count(x).alias("_n"), F.avg(x).alias("_mu"), F.var_pop(x).alias("_v"),
                 F.min(x).alias("_lo"), F.max(x).alias("_hi"),
                 F.count_if(x.isNull()).alias("_lead")]
    if others:
        aggs.append(F.count(F.struct(*others)).alias("_rows"))
    # Group by the bucket struct alone and read series and day back from it, so
    # this branch needs exactly the columns the join branch needs and Spark
    # reuses one shuffle for both.
    days = local.groupBy(BUCKET).agg(*aggs).select(
        "*", *[F.col(f"{BUCKET}.{c}").alias(c) for c in (*spec.series, DAY, SLICE)]
    )
    days = _carries(days, spec, len(measures), how)
    ti = measures.index(spec.target)
    if moments:
        lead_value = F.coalesce(F.col(f"_fwd{ti}"), F.col(f"_head{ti}")) if how == "impute" else F.lit(None)
        days = _merged_moments(days, spec, lead_value.cast("double"))
    carried = [c for c in days.columns if c.startswith(("_fwd", "_bwd", "_head")) or c in (SERIES_MEAN, SERIES_STD)]
    joined = local.join(days.select(BUCKET, *carried), BUCKET, "left")

    filled = {}
    for i, m in enumerate(measures):
        if how == "forward":
            filled[m] = F.coalesce(loc[m], F.col(f"_fwd{i}"))
        elif how == "backward":
            filled[m] = F.coalesce(loc[m], F.col(f"_bwd{i}"))
        elif how == "impute":
            filled[m] = F.coalesce(loc[m], F.col(f"_fwd{i}"), F.col(f"_head{i}"))
    out = joined.withColumns(filled) if filled else joined
    rebuilt = {c: F.col(f"{BUCKET}.{c}") for c in (*spec.series, DAY, SLICE)}
    out = out.withColumns({c: e for c, e in rebuilt.items() if c in b.columns})
    keep = list(b.columns)
    if n_std is not None:
        x, mean, std = F.col(spec.target), F.col(SERIES_MEAN), F.col(SERIES_STD)
        clamp = F.greatest(mean - F.lit(n_std) * std, F.least(x, mean + F.lit(n_std) * std))
        capped = F.when(x.isNotNull() & mean.isNotNull() & std.isNotNull(), clamp).otherwise(x)
        if flag_capped:
            out = out.withColumn(flag_capped, ~capped.eqNullSafe(x))
            keep.append(flag_capped)
        out = out.withColumn(spec.target, capped)
    if with_stats:
        keep += [SERIES_MEAN, SERIES_STD]
    return out.select(*keep)


def forward_fill(df: DataFrame, spec: SeriesSpec = READINGS, measures: Sequence[str] | None = None) -> DataFrame:
    """Replace each NULL measure with the series' latest earlier non-null value."""
    return drop_bucket(fill_bucketed(with_bucket(df, spec), spec, "forward", measures))


def backward_fill(df: DataFrame, spec: SeriesSpec = READINGS, measures: Sequence[str] | None = None) -> DataFrame:
    """Replace each NULL measure with the series' earliest later non-null value."""
    return drop_bucket(fill_bucketed(with_bucket(df, spec), spec, "backward", measures))


def impute_missing(df: DataFrame, spec: SeriesSpec = READINGS, measures: Sequence[str] | None = None) -> DataFrame:
    """Forward fill, then backward fill for leading gaps, each measure alone.

    No interpolation and no distance limit; missing instants stay missing and a
    measure NULL throughout its series stays NULL.
    """
    return drop_bucket(fill_bucketed(with_bucket(df, spec), spec, "impute", measures))


def attach_series_baseline(df: DataFrame, spec: SeriesSpec = READINGS, impute: bool = False) -> DataFrame:
    """Add ``series_mean`` and ``series_std`` of the target measure to every row.

    With ``impute`` the measures are imputed in the same pass and the
    statistics describe the imputed target.
    """
    out = fill_bucketed(with_bucket(df, spec), spec, "impute" if impute else "none", with_stats=True)
    return out if BUCKET in df.columns else drop_bucket(out)


def cap_outliers(df: DataFrame, spec: SeriesSpec = READINGS, n_std: float = 3.0, impute: bool = False) -> DataFrame:
    """Clamp the target measure per series; drops no rows and keeps NULL as NULL.

    Statistics cover every row of the series, the outlier included, so
    capping twice would move values again; apply it once. With ``impute`` the
    measures are imputed first, in the same pass.
    """
    out = fill_bucketed(with_bucket(df, spec), spec, "impute" if impute else "none", n_std=n_std)
    return out if BUCKET in df.columns else drop_bucket(out)


def clean(df: DataFrame, spec: SeriesSpec = READINGS, n_std: float | Column = 3.0, keep_bucket: bool = False,
          repair: bool = False, order: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """De-duplicate (latest ingest wins), impute, then cap the target measure.

    With ``repair`` out-of-range measures are set to NULL after
    de-duplication, so they are imputed instead of quarantined. With
    ``keep_bucket`` the internal day and bucket columns stay, letting a
    following per-day step reuse the partitioning. ``order`` overrides the
    columns that pick the surviving copy of a key (see :func:`dedup_latest`).
    ``keep`` names further columns of the surviving copy to keep; ``n_std`` may
    be an expression over them, for widths that differ between readings.
    """
    latest = dedup_in_buckets(df, spec, order)
    if repair:
        latest = nullify_out_of_range(latest)
    b = latest.select(*spec.reading_columns, *keep, *BUCKET_COLUMNS)
    out = fill_bucketed(b, spec, "impute", n_std=n_std)
    return out if keep_bucket else drop_bucket(out)


def clean_with_lineage(df: DataFrame, spec: SeriesSpec = READINGS, n_std: float = 3.0) -> DataFrame:
    """Like :func:`clean`, keeping the surviving copy's lineage columns."""
    return clean(df, spec, n_std, keep=[c for c in spec.lineage if c in df.columns])
