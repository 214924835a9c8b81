"""Ready-made jobs over a folder of input tables.

Each function takes a session and the folder holding ``turbine_readings``,
``quality_rules``, ``landed_lines`` and ``turbine_register`` as Parquet, and returns a lazy
DataFrame; nothing runs until the caller acts on it. They compose the
operators the way the scheduled jobs and reports do, so each one is also an
example of the intended use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators import anomalies as an
from galeforce.operators import cleaning as cl
from galeforce.operators import dynamics as dy
from galeforce.operators import power_curves as pc
from galeforce.operators import quality as q
from galeforce.operators import reports as rp
from galeforce.operators import summaries as sm
from galeforce.operators import uptime as up
from galeforce.plans import audit, layers
from galeforce.plans.class_limits import class_limits_refresh as refresh_by_class
from galeforce.plans.layers import LayerTables
from galeforce.session import configure, scratch_path
from galeforce.sources import csv, tables
from galeforce.sources.tables import read_input, read_readings
from galeforce.spec import LINEAGE_COLUMNS, RAW_COLUMNS, READINGS, SeriesSpec
from galeforce.streaming import silence

DEFAULT_SET = "default"


def _start(spark: SparkSession) -> SparkSession:
    return configure(spark)


def default_rules_of(spark: SparkSession, data_dir: str) -> list[q.Rule]:
    """The ``default`` set of the rule table."""
    return q.rules_of_set(read_input(spark, data_dir, "quality_rules"), DEFAULT_SET)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(_start(spark), data_dir)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return q.valid_rows(raw, default_rules_of(spark, data_dir))


def _deduped_valid(spark: SparkSession, data_dir: str, newest_first: bool = False) -> tuple[DataFrame, SeriesSpec]:
    valid = _valid(spark, data_dir)
    latest = cl.dedup_in_buckets(valid, newest_first=newest_first)
    return latest.select(*READINGS.reading_columns, *cl.BUCKET_COLUMNS), READINGS


def cleaned_with_spec(spark: SparkSession, data_dir: str, keep_bucket: bool = False) -> tuple[DataFrame, SeriesSpec]:
    """Validated readings, de-duplicated, imputed and capped, with the series layout used.

    Every later per-day step must use the same layout.
    """
    valid = _valid(spark, data_dir)
    return cl.clean(valid, keep_bucket=keep_bucket), READINGS


def cleaned(spark: SparkSession, data_dir: str, keep_bucket: bool = False) -> DataFrame:
    """Validated readings, de-duplicated, imputed and capped."""
    return cleaned_with_spec(spark, data_dir, keep_bucket)[0]


# --- cleaning -----------------------------------------------------------------

def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.dedup_latest(_raw(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.forward_fill(*_deduped_valid(spark, data_dir))


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.backward_fill(*_deduped_valid(spark, data_dir, newest_first=True))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.impute_missing(*_deduped_valid(spark, data_dir))


def series_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.drop_bucket(cl.attach_series_baseline(*_deduped_valid(spark, data_dir), impute=True))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.drop_bucket(cl.cap_outliers(*_deduped_valid(spark, data_dir), impute=True))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def clean_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return cl.clean(raw, repair=True)


# --- quality ------------------------------------------------------------------

def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.usable_rules(read_input(_start(spark), data_dir, "quality_rules"))


def rule_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select(*RAW_COLUMNS)
    return q.tag_failures(raw, default_rules_of(spark, data_dir))


def quality_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid(spark, data_dir).select(*RAW_COLUMNS)


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select(*RAW_COLUMNS)
    return q.quarantined_rows(raw, default_rules_of(spark, data_dir))


def default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each shipped rule, counted in one pass."""
    raw = _raw(spark, data_dir)
    rules = q.DEFAULT_RULES
    q.check_rules(raw, rules)
    counts = raw.agg(
        *[F.count_if(~F.coalesce(F.expr(r.constraint), F.lit(True))).alias(f"r{i}") for i, r in enumerate(rules)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"r{i}").alias("rows_failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def range_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.nullify_out_of_range(_raw(spark, data_dir).select(*RAW_COLUMNS))


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with power; ``quality.dropped_rows("power_output_present")`` tells how many had none."""
    kept, _ = q.expect_or_drop(cleaned(spark, data_dir), "power_output_present", "power_output IS NOT NULL")
    return kept


# --- summaries and reports ----------------------------------------------------

def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.daily_summary(*cleaned_with_spec(spark, data_dir, keep_bucket=True))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.overall_summary(cleaned(spark, data_dir))


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.incomplete_days(daily_summary(spark, data_dir))


def fleet_daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.fleet_daily_power(daily_summary(spark, data_dir))


def quarantine_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.quarantine_by_rule(quality_quarantine(spark, data_dir))


def power_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.power_by_turbine(overall_summary(spark, data_dir))


def daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    based = an.attach_daily_baseline(*cleaned_with_spec(spark, data_dir, keep_bucket=True))
    return cl.drop_bucket(based)


def daily_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = an.daily_zscore(*cleaned_with_spec(spark, data_dir, keep_bucket=True))
    return scored.select(*READINGS.series, READINGS.time, "date", READINGS.target, "z_score")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.detect_anomalies(*cleaned_with_spec(spark, data_dir, keep_bucket=True))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.anomaly_summary(detect_anomalies(spark, data_dir))


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.anomaly_hotspots(anomaly_summary(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_anomalies(detect_anomalies(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.ordered_preview(cleaned(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["site_id", "turbine_id", "wind_speed", "wind_direction", "power_output"]
    return sm.column_profile(cleaned(spark, data_dir), cols)


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return sm.distinct_series_count(raw, "input").unionByName(
        sm.distinct_series_count(detect_anomalies(spark, data_dir), "anomalies")
    )


def table_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared reading columns of the raw readings, lineage left out."""
    return _raw(spark, data_dir).select(*RAW_COLUMNS)


# --- tables, files and scheduled layers -----------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw readings as a catalog table, then read it by name."""
    spark = _start(spark)
    ns = tables.fresh_namespace(spark, "raw")
    tables.register_parquet(spark, f"{ns}.turbine_readings", f"{data_dir.rstrip('/')}/turbine_readings.parquet")
    return tables.scan_table(spark, f"{ns}.turbine_readings")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the declared reading columns to a new table twice; read it back."""
    spark = _start(spark)
    target = f"{tables.fresh_namespace(spark, 'overwrite')}.readings"
    rows = table_scan_columns(spark, data_dir)
    tables.overwrite_table(rows, target)
    return tables.overwrite_table(rows, target)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed data lines of the latest version of every landed file."""
    landed = read_input(_start(spark), data_dir, "landed_lines")
    return csv.malformed_lines(csv.versions(landed, "latest"))


def _layer_tables(spark: SparkSession) -> LayerTables:
    return LayerTables(tables.fresh_namespace(spark, "layers"))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver_quarantine and silver_cleaned_readings; return the cleaned table."""
    layer = _layer_tables(_start(spark))
    raw = _raw(spark, data_dir)
    result = layers.silver_refresh(raw, default_rules_of(spark, data_dir), layer)
    return result.cleaned


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, then the four gold tables; returns their row counts."""
    layer = _layer_tables(_start(spark))
    raw = _raw(spark, data_dir)
    layers.silver_refresh(raw, default_rules_of(spark, data_dir), layer)
    return layers.gold_refresh(spark, layer)


def silver_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declarative silver: lineage kept in both tables, rows without power dropped."""
    layer = _layer_tables(_start(spark))
    raw = _raw(spark, data_dir)
    result = layers.silver_refresh(
        raw, default_rules_of(spark, data_dir), layer,
        keep_lineage=True, expectations=[layers.POWER_PRESENT],
    )
    return result.cleaned.select(*READINGS.reading_columns, *LINEAGE_COLUMNS)


def class_limits_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and anomalies with each machine's own limits; returns the anomalies."""
    layer = _layer_tables(_start(spark))
    register = read_input(spark, data_dir, "turbine_register")
    return refresh_by_class(_raw(spark, data_dir), default_rules_of(spark, data_dir), register, layer)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audit.run_audit(raw, default_rules_of(spark, data_dir))


# --- further reports ------------------------------------------------------------

def extended_quarantine_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine overview under the ``extended`` rule set (a NULL rule result passes)."""
    raw = _raw(spark, data_dir).select(*RAW_COLUMNS)
    rules = q.rules_of_set(read_input(spark, data_dir, "quality_rules"), "extended")
    return rp.quarantine_by_rule(q.quarantined_rows(raw, rules))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and reading day: readings ingested after the next daily run."""
    return sm.late_arrivals(_raw(spark, data_dir))


def site_daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet power trend per site and date."""
    return rp.site_daily_power(daily_summary(spark, data_dir))


def stuck_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-days with cleaned readings that report output in calm air."""
    return an.stuck_meter_days(cleaned(spark, data_dir))


def ingest_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file of the raw readings: repeats and rows superseded by later copies."""
    return sm.ingest_duplicates(_raw(spark, data_dir))


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's hours with a cleaned power value, silent days included."""
    last_day = _valid(spark, data_dir).select(F.max(F.to_date(READINGS.time))).scalar()
    return up.daily_availability(cleaned(spark, data_dir), last_day)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine's spans of hours without a valid reading (cleaning adds and moves none)."""
    return up.outage_episodes(_valid(spark, data_dir))


def capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy and capacity factor against the rated power in force."""
    return up.capacity_factors(cleaned(spark, data_dir), read_input(spark, data_dir, "turbine_register"))


def power_curve_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings, as measured, that depart from their turbine's wind-to-power curve."""
    return an.power_curve_deviation(cl.dedup_latest(_valid(spark, data_dir)))


def rule_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that only the ``extended`` rule set would quarantine, per rule."""
    raw = _raw(spark, data_dir).select(*RAW_COLUMNS, "_source_file", "_source_line")
    extended = q.rules_of_set(read_input(spark, data_dir, "quality_rules"), "extended")
    return q.rule_set_difference(raw, default_rules_of(spark, data_dir), extended)


def power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine's steepest rise and fall of power within four hours, per day."""
    return dy.power_ramps(cleaned(spark, data_dir))


def start_stop_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each turbine started and how often it stopped only briefly, per month."""
    return dy.start_stop_cycles(*cleaned_with_spec(spark, data_dir, keep_bucket=True))


def wake_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output of each turbine relative to its neighbours, by wind direction."""
    return dy.wake_effects(cl.dedup_latest(_valid(spark, data_dir)))


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most turbines of each site down at once, per day."""
    return up.site_outages(outage_episodes(spark, data_dir), cleaned(spark, data_dir))


def outage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each outage cost, estimated from the site's other turbines."""
    return up.outage_losses(outage_episodes(spark, data_dir), cleaned(spark, data_dir, keep_bucket=True))


def robust_power_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power limits per turbine and wind speed from quartiles."""
    return pc.robust_power_limits(cl.dedup_latest(_valid(spark, data_dir)))


def yield_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines whose output slowly falls below their own power curve."""
    return pc.yield_drift(cl.dedup_latest(_valid(spark, data_dir)))


def silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw readings and list the turbines that fell silent for more than six hours."""
    rules = default_rules_of(_start(spark), data_dir)
    stream = silence.readings_stream(spark, f"{data_dir.rstrip('/')}/turbine_readings.parquet")
    state = f"{tables.fresh_namespace(spark, 'silence')}.reading_marks"
    return silence.watch_silence(stream, state, scratch_path(spark, "silence-checkpoint"), lambda batch: q.valid_rows(batch, rules))
