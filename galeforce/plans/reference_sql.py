"""Reference SQL for the jobs in :mod:`galeforce.plans.jobs`, written for DuckDB.

Each constant states, independently of the Spark code, what one job returns,
over views named ``turbine_readings``, ``quality_rules``, ``landed_lines`` and
``turbine_register``
(session time zone UTC). The test suite runs both and compares the rows. The
SQL uses whole-series window frames that are fine on one machine and small
data but are exactly what the Spark jobs avoid at scale.

Rounding: Spark rounds the shortest decimal form of a double, so this SQL
rounds a DECIMAL(28,9) cast, which agrees except within 5e-10 of a tie.
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(28,9)), {places}) AS DOUBLE)"


# The shipped rules as SQL: TRUE when a row passes, per rule.
_RULE_PASS = {
    "valid_timestamp": "timestamp IS NOT NULL",
    "valid_turbine_id": "turbine_id IS NOT NULL AND turbine_id BETWEEN 1 AND 15",
    "valid_wind_speed": "wind_speed IS NULL OR wind_speed BETWEEN 0 AND 100",
    "valid_wind_direction": "wind_direction IS NULL OR wind_direction BETWEEN 0 AND 360",
    "valid_power_output": "power_output IS NULL OR power_output BETWEEN 0 AND 15",
}
_ALL_PASS = " AND ".join(f"COALESCE(({c}), TRUE)" for c in _RULE_PASS.values())

_DEDUP_ORDER = "_ingested_at DESC, _source_file DESC, _source_line DESC NULLS LAST"

_VALID = f"""valid AS (SELECT * FROM turbine_readings WHERE {_ALL_PASS})"""

_DEDUP_VALID = f"""deduped AS (
  SELECT site_id, turbine_id, timestamp, wind_speed, wind_direction, power_output FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id, turbine_id, timestamp ORDER BY {_DEDUP_ORDER}) AS rn
    FROM valid) WHERE rn = 1)"""


def _fill(src: str, how: str, nulls: str = "NULLS LAST") -> str:
    part = f"PARTITION BY site_id, turbine_id ORDER BY timestamp {nulls}"
    cols = []
    for m in ("wind_speed", "wind_direction", "power_output"):
        fwd = f"last_value({m} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        bwd = f"first_value({m} IGNORE NULLS) OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        if how == "forward":
            cols.append(f"{fwd} AS {m}")
        elif how == "backward":
            cols.append(f"{bwd} AS {m}")
        else:
            cols.append(f"COALESCE({fwd}, {bwd}) AS {m}")
    return f"SELECT site_id, turbine_id, timestamp, {', '.join(cols)} FROM {src}"


_IMPUTED = f"imputed AS ({_fill('deduped', 'impute')})"

_CAP = """SELECT site_id, turbine_id, timestamp, wind_speed, wind_direction,
  CASE WHEN power_output IS NOT NULL AND m IS NOT NULL AND s IS NOT NULL
       THEN greatest(m - 3.0 * s, least(power_output, m + 3.0 * s)) ELSE power_output END AS power_output
FROM (SELECT *,
  CASE WHEN site_id IS NOT NULL AND turbine_id IS NOT NULL
       THEN avg(power_output) OVER (PARTITION BY site_id, turbine_id) END AS m,
  CASE WHEN site_id IS NOT NULL AND turbine_id IS NOT NULL
       THEN stddev_samp(power_output) OVER (PARTITION BY site_id, turbine_id) END AS s
  FROM {src})"""

_CLEANED = f"""WITH {_VALID}, {_DEDUP_VALID}, {_IMPUTED},
cleaned AS ({_CAP.format(src='imputed')})"""

_DAILY = f"""daily AS (
  SELECT site_id, turbine_id, CAST(timestamp AS DATE) AS date,
    min(power_output) AS min_power, max(power_output) AS max_power,
    {_r('avg(power_output)', 4)} AS mean_power, CAST(count(power_output) AS BIGINT) AS record_count
  FROM cleaned GROUP BY site_id, turbine_id, CAST(timestamp AS DATE))"""

_OVERALL = f"""overall AS (
  SELECT site_id, turbine_id, min(power_output) AS min_power, max(power_output) AS max_power,
    {_r('avg(power_output)', 4)} AS mean_power, {_r('stddev_samp(power_output)', 4)} AS std_power,
    CAST(count(power_output) AS BIGINT) AS total_records
  FROM cleaned GROUP BY site_id, turbine_id)"""

_BASELINE = """based AS (
  SELECT *, CAST(timestamp AS DATE) AS date,
    CASE WHEN site_id IS NOT NULL AND turbine_id IS NOT NULL AND timestamp IS NOT NULL
      THEN avg(power_output) OVER (PARTITION BY site_id, turbine_id, CAST(timestamp AS DATE)) END AS daily_mean,
    CASE WHEN site_id IS NOT NULL AND turbine_id IS NOT NULL AND timestamp IS NOT NULL
      THEN stddev_samp(power_output) OVER (PARTITION BY site_id, turbine_id, CAST(timestamp AS DATE)) END AS daily_std
  FROM cleaned)"""

_SCORED = f"""scored AS (
  SELECT *, CASE WHEN daily_std > 0 THEN {_r('(power_output - daily_mean) / daily_std', 4)} ELSE 0.0 END AS z_score
  FROM based)"""

_ANOMALIES = f"""anomalies AS (
  SELECT timestamp, site_id, turbine_id, power_output, wind_speed,
    {_r('daily_mean', 4)} AS daily_mean, {_r('daily_std', 4)} AS daily_std, z_score,
    {_r('power_output - daily_mean', 4)} AS deviation_mw
  FROM scored WHERE abs(z_score) > 2.0)"""

_ANOMALY_SUMMARY = f"""anomaly_summary AS (
  SELECT site_id, turbine_id, CAST(count(*) AS BIGINT) AS anomaly_count,
    {_r('avg(deviation_mw)', 4)} AS avg_deviation_mw, {_r('max(abs(z_score))', 4)} AS max_abs_z_score
  FROM anomalies GROUP BY site_id, turbine_id)"""

_RAW6 = "timestamp, site_id, turbine_id, wind_speed, wind_direction, power_output"

DEDUP_READINGS_SQL = f"""
SELECT timestamp, site_id, turbine_id, wind_speed, wind_direction, power_output,
  _ingested_at, _source_file, _source_line FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id, turbine_id, timestamp ORDER BY {_DEDUP_ORDER}) AS rn
  FROM turbine_readings) WHERE rn = 1"""

FORWARD_FILL_SQL = f"WITH {_VALID}, {_DEDUP_VALID} {_fill('deduped', 'forward')}"
BACKWARD_FILL_SQL = f"WITH {_VALID}, {_DEDUP_VALID} {_fill('deduped', 'backward')}"
IMPUTE_MISSING_SQL = f"WITH {_VALID}, {_DEDUP_VALID}, {_IMPUTED} SELECT * FROM imputed"

SERIES_BASELINE_SQL = f"""WITH {_VALID}, {_DEDUP_VALID}, {_IMPUTED}
SELECT *,
  CASE WHEN site_id IS NOT NULL AND turbine_id IS NOT NULL
       THEN avg(power_output) OVER (PARTITION BY site_id, turbine_id) END AS series_mean,
  CASE WHEN site_id IS NOT NULL AND turbine_id IS NOT NULL
       THEN stddev_samp(power_output) OVER (PARTITION BY site_id, turbine_id) END AS series_std
FROM imputed"""

CAP_OUTLIERS_SQL = f"WITH {_VALID}, {_DEDUP_VALID}, {_IMPUTED} {_CAP.format(src='imputed')}"
CLEAN_READINGS_SQL = f"{_CLEANED} SELECT * FROM cleaned"

_REPAIRED = f"""WITH rdedup AS (
  SELECT site_id, turbine_id, timestamp,
    CASE WHEN wind_speed BETWEEN 0 AND 100 THEN wind_speed END AS wind_speed,
    CASE WHEN wind_direction BETWEEN 0 AND 360 THEN wind_direction END AS wind_direction,
    CASE WHEN power_output BETWEEN 0 AND 15 THEN power_output END AS power_output
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id, turbine_id, timestamp ORDER BY {_DEDUP_ORDER}) AS rn
        FROM turbine_readings) WHERE rn = 1),
rimputed AS ({_fill('rdedup', 'impute', 'NULLS FIRST')})"""
CLEAN_REPAIR_SQL = f"{_REPAIRED} {_CAP.format(src='rimputed')}"

RULE_TABLE_SQL = """
SELECT rule_set, CAST(ROW_NUMBER() OVER (PARTITION BY rule_set ORDER BY rule_id) AS INTEGER) AS position,
  name, "constraint", description FROM (
  SELECT rule_id, rule_set, trim(COALESCE(name, '')) AS name, trim(COALESCE("constraint", '')) AS "constraint",
    trim(COALESCE(description, '')) AS description FROM quality_rules)
WHERE name <> '' AND NOT starts_with(name, '#') AND "constraint" <> ''"""

_FAILED = "list_filter([" + ", ".join(
    f"CASE WHEN NOT ({c}) THEN '{n}' END" for n, c in _RULE_PASS.items()
) + "], lambda x: x IS NOT NULL)"

RULE_TAGGING_SQL = f"SELECT {_RAW6}, {_FAILED} AS _failed_rules FROM turbine_readings"
QUALITY_VALID_SQL = f"SELECT {_RAW6} FROM turbine_readings WHERE {_ALL_PASS}"

DEFAULT_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule_name, {i + 1} AS position, "
    f"CAST(count(*) FILTER (WHERE NOT COALESCE(({c}), TRUE)) AS BIGINT) AS rows_failed FROM turbine_readings"
    for i, (n, c) in enumerate(_RULE_PASS.items())
)

RANGE_NULLIFY_SQL = """
SELECT timestamp, site_id, turbine_id,
  CASE WHEN wind_speed BETWEEN 0 AND 100 THEN wind_speed END AS wind_speed,
  CASE WHEN wind_direction BETWEEN 0 AND 360 THEN wind_direction END AS wind_direction,
  CASE WHEN power_output BETWEEN 0 AND 15 THEN power_output END AS power_output
FROM turbine_readings"""

EXPECT_OR_DROP_SQL = f"{_CLEANED} SELECT * FROM cleaned WHERE power_output IS NOT NULL"

DAILY_SUMMARY_SQL = f"{_CLEANED}, {_DAILY} SELECT * FROM daily"
OVERALL_SUMMARY_SQL = f"{_CLEANED}, {_OVERALL} SELECT * FROM overall"
POWER_BY_TURBINE_SQL = f"{_CLEANED}, {_OVERALL} SELECT * FROM overall ORDER BY site_id, turbine_id"
INCOMPLETE_DAYS_SQL = (
    f"{_CLEANED}, {_DAILY} SELECT site_id, turbine_id, date, record_count FROM daily WHERE record_count < 24"
)
FLEET_DAILY_POWER_SQL = f"""{_CLEANED}, {_DAILY}
SELECT date, {_r('avg(mean_power)', 3)} AS avg_mean_power, {_r('min(min_power)', 3)} AS fleet_min_power,
  {_r('max(max_power)', 3)} AS fleet_max_power, CAST(sum(record_count) AS BIGINT) AS total_readings
FROM daily GROUP BY date ORDER BY date"""

QUARANTINE_BY_RULE_SQL = f"""
SELECT failed_rule, CAST(count(*) AS BIGINT) AS rows_quarantined
FROM (SELECT unnest({_FAILED}) AS failed_rule FROM turbine_readings)
GROUP BY failed_rule ORDER BY rows_quarantined DESC, failed_rule"""

DAILY_BASELINE_SQL = f"""{_CLEANED}, {_BASELINE}
SELECT site_id, turbine_id, timestamp, wind_speed, wind_direction, power_output, date, daily_mean, daily_std
FROM based"""
DAILY_ZSCORE_SQL = f"""{_CLEANED}, {_BASELINE}, {_SCORED}
SELECT site_id, turbine_id, timestamp, date, power_output,
  CASE WHEN daily_std > 0 THEN z_score ELSE 0.0 END AS z_score FROM scored"""
DETECT_ANOMALIES_SQL = f"{_CLEANED}, {_BASELINE}, {_SCORED}, {_ANOMALIES} SELECT * FROM anomalies"
ANOMALY_SUMMARY_SQL = (
    f"{_CLEANED}, {_BASELINE}, {_SCORED}, {_ANOMALIES}, {_ANOMALY_SUMMARY} SELECT * FROM anomaly_summary"
)
ANOMALY_HOTSPOTS_SQL = (
    f"{_CLEANED}, {_BASELINE}, {_SCORED}, {_ANOMALIES}, {_ANOMALY_SUMMARY} SELECT * FROM anomaly_summary "
    "ORDER BY anomaly_count DESC, max_abs_z_score DESC, site_id, turbine_id"
)
TOP_ANOMALIES_SQL = f"""{_CLEANED}, {_BASELINE}, {_SCORED}, {_ANOMALIES}
SELECT timestamp, site_id, turbine_id, power_output, daily_mean, deviation_mw, z_score FROM anomalies
ORDER BY abs(z_score) DESC, site_id, turbine_id, timestamp LIMIT 200"""
ORDERED_PREVIEW_SQL = f"{_CLEANED} SELECT * FROM cleaned ORDER BY site_id, turbine_id, timestamp LIMIT 10"

COLUMN_PROFILE_SQL = f"{_CLEANED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    "FROM cleaned"
    for c in ("site_id", "turbine_id", "wind_speed", "wind_direction", "power_output")
)

DISTINCT_SERIES_SQL = f"""{_CLEANED}, {_BASELINE}, {_SCORED}, {_ANOMALIES}
SELECT 'input' AS scope, CAST(count(*) AS BIGINT) AS series_count
FROM (SELECT DISTINCT site_id, turbine_id FROM turbine_readings)
UNION ALL
SELECT 'anomalies', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT site_id, turbine_id FROM anomalies)"""

RUN_AUDIT_SQL = f"""{_CLEANED}, {_DAILY}, {_BASELINE}, {_SCORED}, {_ANOMALIES}, {_ANOMALY_SUMMARY},
counts AS (
  SELECT (SELECT count(*) FROM turbine_readings) AS input,
         (SELECT count(*) FROM valid) AS valid,
         (SELECT count(*) FROM deduped) AS deduped,
         (SELECT count(*) FROM deduped d JOIN cleaned c USING (site_id, turbine_id, timestamp)
            WHERE d.power_output IS NULL AND c.power_output IS NOT NULL) AS power_filled,
         (SELECT count(*) FROM imputed i JOIN cleaned c USING (site_id, turbine_id, timestamp)
            WHERE i.power_output IS DISTINCT FROM c.power_output) AS power_capped,
         (SELECT count(*) FROM daily) AS daily_rows,
         (SELECT count(*) FROM anomalies) AS anomalies,
         (SELECT count(*) FROM anomaly_summary) AS anomaly_series)
SELECT stage, CAST(row_count AS BIGINT) AS row_count FROM counts,
  (VALUES ('input', 1), ('quarantined', 2), ('valid', 3), ('duplicates_removed', 4), ('cleaned', 5),
          ('power_filled', 6), ('power_capped', 7), ('daily_rows', 8), ('anomalies', 9),
          ('anomaly_series', 10)) AS s(stage, i),
  LATERAL (SELECT CASE i WHEN 1 THEN input WHEN 2 THEN input - valid WHEN 3 THEN valid
    WHEN 4 THEN valid - deduped WHEN 5 THEN deduped WHEN 6 THEN power_filled WHEN 7 THEN power_capped
    WHEN 8 THEN daily_rows WHEN 9 THEN anomalies ELSE anomaly_series END AS row_count)"""

TABLE_SCAN_SQL = f"SELECT {_RAW6} FROM turbine_readings"

# The extended rule set as stored in the rule table: the five shipped rules plus one that is
# NULL when a measure is NULL (and therefore passes).
_EXTENDED_PASS = dict(_RULE_PASS, power_needs_wind="NOT (wind_speed < 1 AND power_output > 0.5)")
_EXTENDED_FAILED = "list_filter([" + ", ".join(
    f"CASE WHEN NOT ({c}) THEN '{n}' END" for n, c in _EXTENDED_PASS.items()
) + "], lambda x: x IS NOT NULL)"

EXTENDED_QUARANTINE_BY_RULE_SQL = f"""
SELECT failed_rule, CAST(count(*) AS BIGINT) AS rows_quarantined
FROM (SELECT unnest({_EXTENDED_FAILED}) AS failed_rule FROM turbine_readings)
GROUP BY failed_rule ORDER BY rows_quarantined DESC, failed_rule"""

LATE_ARRIVALS_SQL = """
SELECT site_id, CAST(timestamp AS DATE) AS date, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE _ingested_at >= CAST(CAST(timestamp AS DATE) + INTERVAL 2 DAY AS TIMESTAMPTZ))
       AS BIGINT) AS late_readings,
  CAST(ROUND(CAST(max((epoch_us(_ingested_at) - epoch_us(timestamp)) / 3.6e9) AS DECIMAL(28,9)), 2) AS DOUBLE)
    AS max_delay_hours
FROM turbine_readings WHERE timestamp IS NOT NULL
GROUP BY site_id, CAST(timestamp AS DATE)"""

GOLD_REFRESH_SQL = f"""{_CLEANED}, {_DAILY}, {_OVERALL}, {_BASELINE}, {_SCORED}, {_ANOMALIES}, {_ANOMALY_SUMMARY}
SELECT 'gold_daily_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM daily
UNION ALL SELECT 'gold_overall_summary', CAST(count(*) AS BIGINT) FROM overall
UNION ALL SELECT 'gold_anomalies', CAST(count(*) AS BIGINT) FROM anomalies
UNION ALL SELECT 'gold_anomaly_summary', CAST(count(*) AS BIGINT) FROM anomaly_summary"""

SILVER_WITH_LINEAGE_SQL = f"""{_CLEANED},
survivors AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id, turbine_id, timestamp ORDER BY {_DEDUP_ORDER}) AS rn
  FROM valid) WHERE rn = 1)
SELECT c.site_id, c.turbine_id, c.timestamp, c.wind_speed, c.wind_direction, c.power_output,
  s._ingested_at, s._source_file, s._source_line
FROM cleaned c JOIN survivors s
  ON c.site_id = s.site_id AND c.turbine_id = s.turbine_id AND c.timestamp = s.timestamp
WHERE c.power_output IS NOT NULL"""

SITE_DAILY_POWER_SQL = f"""{_CLEANED}, {_DAILY}
SELECT site_id, date, {_r('avg(mean_power)', 3)} AS avg_mean_power, {_r('min(min_power)', 3)} AS fleet_min_power,
  {_r('max(max_power)', 3)} AS fleet_max_power, CAST(sum(record_count) AS BIGINT) AS total_readings
FROM daily GROUP BY site_id, date ORDER BY site_id, date"""

STUCK_METER_DAYS_SQL = f"""{_CLEANED}
SELECT site_id, turbine_id, CAST(timestamp AS DATE) AS date,
  CAST(count(*) FILTER (WHERE wind_speed < 1.0 AND power_output > 0.5) AS BIGINT) AS suspect_readings,
  CAST(count(*) AS BIGINT) AS readings,
  {_r("count(*) FILTER (WHERE wind_speed < 1.0 AND power_output > 0.5) / count(*)", 4)} AS suspect_share
FROM cleaned GROUP BY site_id, turbine_id, CAST(timestamp AS DATE)
HAVING count(*) FILTER (WHERE wind_speed < 1.0 AND power_output > 0.5) > 0"""

INGEST_DUPLICATES_SQL = f"""
WITH kept AS (SELECT _source_file, count(*) AS k FROM ({DEDUP_READINGS_SQL}) GROUP BY _source_file),
repeated AS (SELECT _source_file, count(*) AS r FROM (
  SELECT _source_file, _source_line FROM turbine_readings GROUP BY _source_file, _source_line HAVING count(*) > 1)
  GROUP BY _source_file),
per_file AS (SELECT _source_file, count(*) AS n, count(DISTINCT (_ingested_at, _source_line)) AS own
  FROM turbine_readings GROUP BY _source_file)
SELECT p._source_file, CAST(p.n AS BIGINT) AS rows, CAST(COALESCE(r.r, 0) AS BIGINT) AS repeated_lines,
  CAST(p.own - COALESCE(k.k, 0) AS BIGINT) AS superseded_rows
FROM per_file p LEFT JOIN repeated r USING (_source_file) LEFT JOIN kept k USING (_source_file)"""

TURBINE_AVAILABILITY_SQL = f"""{_CLEANED},
present AS (
  SELECT site_id, turbine_id, CAST(timestamp AS DATE) AS date,
    count(DISTINCT date_trunc('hour', timestamp)) FILTER (WHERE power_output IS NOT NULL) AS hours
  FROM cleaned GROUP BY ALL),
days AS (
  SELECT site_id, turbine_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP),
    CAST((SELECT max(date) FROM present) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM present GROUP BY site_id, turbine_id)
SELECT site_id, turbine_id, date, CAST(COALESCE(hours, 0) AS BIGINT) AS hours_present,
  CAST(COALESCE(hours, 0) AS DOUBLE) / 24 AS availability
FROM days LEFT JOIN present USING (site_id, turbine_id, date)"""

OUTAGE_EPISODES_SQL = f"""{_CLEANED},
hours AS (SELECT DISTINCT site_id, turbine_id, date_trunc('hour', timestamp) AS h FROM cleaned),
steps AS (SELECT *, lead(h) OVER (PARTITION BY site_id, turbine_id ORDER BY h) AS n FROM hours)
SELECT site_id, turbine_id, h + INTERVAL 1 HOUR AS outage_start, n AS outage_end,
  CAST(date_diff('hour', h, n) - 1 AS BIGINT) AS hours_missing
FROM steps WHERE n > h + INTERVAL 1 HOUR"""

CAPACITY_FACTORS_SQL = f"""{_CLEANED},
hourly AS (
  SELECT site_id, turbine_id, date_trunc('hour', timestamp) AS h, avg(power_output) AS mwh
  FROM cleaned WHERE power_output IS NOT NULL GROUP BY ALL),
rated AS (
  SELECT y.*, (SELECT r.rated_power FROM turbine_register r
    WHERE r.site_id = y.site_id AND r.turbine_id = y.turbine_id AND r.in_force_from <= y.h
    ORDER BY r.in_force_from DESC, r.register_id DESC LIMIT 1) AS mw
  FROM hourly y)
SELECT site_id, turbine_id, CAST(date_trunc('month', h) AS DATE) AS month, CAST(count(*) AS BIGINT) AS hours_present,
  sum(mwh) AS energy_mwh, sum(mwh) FILTER (WHERE mw > 0) / sum(mw) FILTER (WHERE mw > 0) AS capacity_factor
FROM rated GROUP BY ALL"""

POWER_CURVE_DEVIATION_SQL = f"""WITH {_VALID}, {_DEDUP_VALID},
scored AS (
  SELECT *, avg(power_output) OVER bin AS expected_power, stddev_samp(power_output) OVER bin AS s,
    min(power_output) OVER bin < max(power_output) OVER bin AS varies
  FROM deduped WHERE wind_speed IS NOT NULL AND power_output IS NOT NULL
  WINDOW bin AS (PARTITION BY site_id, turbine_id, floor(wind_speed / 0.5)))
SELECT timestamp, site_id, turbine_id, wind_speed, power_output, expected_power,
  power_output - expected_power AS deviation_mw, {_r('(power_output - expected_power) / s', 4)} AS z_score
FROM scored WHERE varies AND abs({_r('(power_output - expected_power) / s', 4)}) > 2.0"""

RULE_SET_DIFFERENCE_SQL = f"""
SELECT unnest({_EXTENDED_FAILED}) AS failed_rule, {_RAW6}, _source_file, _source_line
FROM turbine_readings WHERE {_ALL_PASS}"""

_REGISTER = """register AS (
  SELECT site_id AS of_site, turbine_id AS of_turbine, in_force_from, turbine_class, max_power, cap_std,
    anomaly_std
  FROM turbine_register
  QUALIFY ROW_NUMBER() OVER (PARTITION BY site_id, turbine_id, in_force_from ORDER BY register_id DESC) = 1)"""
_IN_FORCE = "ASOF LEFT JOIN register ON site_id = of_site AND turbine_id = of_turbine AND timestamp >= in_force_from"

CLASS_LIMITS_REFRESH_SQL = f"""WITH {_REGISTER},
valid AS (
  SELECT turbine_readings.* FROM turbine_readings {_IN_FORCE}
  WHERE {_ALL_PASS} AND COALESCE(power_output <= max_power, TRUE)),
{_DEDUP_VALID}, {_IMPUTED}, limited AS (SELECT * FROM imputed {_IN_FORCE}),
capped AS ({_CAP.replace('3.0', 'COALESCE(cap_std, 3.0)').format(src='limited')}),
cleaned AS (SELECT * FROM capped {_IN_FORCE}),
{_BASELINE}, {_SCORED}
SELECT timestamp, site_id, turbine_id, turbine_class, power_output, wind_speed,
  {_r('daily_mean', 4)} AS daily_mean, {_r('daily_std', 4)} AS daily_std, z_score,
  {_r('power_output - daily_mean', 4)} AS deviation_mw
FROM scored WHERE abs(z_score) > COALESCE(anomaly_std, 2.0)"""

# Job name -> reference SQL, for the jobs whose result SQL states exactly.
POWER_RAMPS_SQL = f"""{_CLEANED},
measured AS (SELECT site_id, turbine_id, timestamp AS t, power_output AS p FROM cleaned WHERE power_output IS NOT NULL),
scored AS (
  SELECT *, p - min(p) OVER recent AS rise, max(p) OVER recent - p AS fall FROM measured
  WINDOW recent AS (PARTITION BY site_id, turbine_id ORDER BY t RANGE BETWEEN INTERVAL 4 HOURS PRECEDING AND CURRENT ROW))
SELECT site_id, turbine_id, CAST(t AS DATE) AS date, {_r('max(rise)', 4)} AS max_rise_mw, {_r('max(fall)', 4)} AS max_fall_mw
FROM scored GROUP BY ALL"""

START_STOP_CYCLES_SQL = f"""{_CLEANED},
states AS (
  SELECT site_id, turbine_id, timestamp AS t, power_output > 0.5 AS producing,
    lag(power_output > 0.5) OVER (PARTITION BY site_id, turbine_id ORDER BY timestamp) AS earlier
  FROM cleaned WHERE power_output IS NOT NULL),
runs AS (
  SELECT *, lead(t) OVER (PARTITION BY site_id, turbine_id ORDER BY t) AS ends FROM states
  WHERE earlier IS NULL OR earlier <> producing),
months AS (SELECT DISTINCT site_id, turbine_id, CAST(date_trunc('month', t) AS DATE) AS month FROM states)
SELECT site_id, turbine_id, month, count(*) FILTER (WHERE producing AND earlier IS NOT NULL) AS starts,
  count(*) FILTER (WHERE NOT producing AND earlier IS NOT NULL AND ends <= t + INTERVAL 2 HOURS) AS short_stops
FROM months LEFT JOIN (SELECT *, CAST(date_trunc('month', t) AS DATE) AS month FROM runs) USING (site_id, turbine_id, month)
GROUP BY ALL"""

WAKE_EFFECTS_SQL = f"""WITH {_VALID}, {_DEDUP_VALID}
SELECT a.site_id, a.turbine_id, b.turbine_id AS other_turbine_id,
  CAST(floor(a.wind_direction / 30) AS INT) % 12 * 30 AS sector, count(*) AS comparisons,
  CASE WHEN sum(b.power_output) <> 0 THEN sum(a.power_output) / sum(b.power_output) END AS relative_power
FROM deduped a JOIN deduped b ON a.site_id = b.site_id AND a.timestamp = b.timestamp AND a.turbine_id <> b.turbine_id
WHERE a.power_output IS NOT NULL AND b.power_output IS NOT NULL AND a.wind_direction IS NOT NULL
GROUP BY ALL"""

_MISSING_HOURS = f"""{OUTAGE_EPISODES_SQL.replace('SELECT site_id, turbine_id, h +', ', outages AS (SELECT site_id, turbine_id, h +')}),
missing AS (SELECT *, unnest(generate_series(outage_start, outage_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM outages)"""

SITE_OUTAGES_SQL = f"""{_MISSING_HOURS},
down AS (SELECT site_id, hour, count(DISTINCT turbine_id) AS n FROM missing GROUP BY ALL)
SELECT site_id, CAST(hour AS DATE) AS date, max(n) AS max_down, arg_max(hour, n * 1e12 - epoch(hour)) AS peak_start,
  CAST(sum(n) AS BIGINT) AS turbine_hours_down, max(n) / any_value(fleet) AS share_down
FROM down JOIN (SELECT site_id, count(DISTINCT turbine_id) AS fleet FROM cleaned GROUP BY ALL) USING (site_id)
GROUP BY site_id, CAST(hour AS DATE)"""

OUTAGE_LOSSES_SQL = f"""{_MISSING_HOURS},
hourly AS (SELECT site_id, turbine_id, date_trunc('hour', timestamp) AS hour, avg(power_output) AS mw
  FROM cleaned WHERE power_output IS NOT NULL GROUP BY ALL),
estimates AS (
  SELECT m.site_id, m.turbine_id, m.outage_start, m.hours_missing, m.hour, avg(y.mw) AS mwh
  FROM missing m LEFT JOIN hourly y ON y.site_id = m.site_id AND y.hour = m.hour AND y.turbine_id <> m.turbine_id
  GROUP BY ALL)
SELECT site_id, turbine_id, outage_start, hours_missing, count(mwh) AS hours_estimated, sum(mwh) AS lost_energy_mwh
FROM estimates GROUP BY ALL"""

REFERENCE_SQL = {
    "power_ramps": POWER_RAMPS_SQL,
    "start_stop_cycles": START_STOP_CYCLES_SQL,
    "wake_effects": WAKE_EFFECTS_SQL,
    "site_outages": SITE_OUTAGES_SQL,
    "outage_losses": OUTAGE_LOSSES_SQL,
    "dedup_readings": DEDUP_READINGS_SQL,
    "forward_fill": FORWARD_FILL_SQL,
    "backward_fill": BACKWARD_FILL_SQL,
    "impute_missing": IMPUTE_MISSING_SQL,
    "series_baseline": SERIES_BASELINE_SQL,
    "cap_outliers": CAP_OUTLIERS_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "clean_repair": CLEAN_REPAIR_SQL,
    "rule_table": RULE_TABLE_SQL,
    "rule_tagging": RULE_TAGGING_SQL,
    "quality_valid": QUALITY_VALID_SQL,
    "default_rules": DEFAULT_RULES_SQL,
    "range_nullify": RANGE_NULLIFY_SQL,
    "expect_or_drop": EXPECT_OR_DROP_SQL,
    "incomplete_days": INCOMPLETE_DAYS_SQL,
    "fleet_daily_power": FLEET_DAILY_POWER_SQL,
    "quarantine_by_rule": QUARANTINE_BY_RULE_SQL,
    "power_by_turbine": POWER_BY_TURBINE_SQL,
    "anomaly_hotspots": ANOMALY_HOTSPOTS_SQL,
    "top_anomalies": TOP_ANOMALIES_SQL,
    "ordered_preview": ORDERED_PREVIEW_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "overall_summary": OVERALL_SUMMARY_SQL,
    "daily_baseline": DAILY_BASELINE_SQL,
    "daily_zscore": DAILY_ZSCORE_SQL,
    "detect_anomalies": DETECT_ANOMALIES_SQL,
    "anomaly_summary": ANOMALY_SUMMARY_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "distinct_series": DISTINCT_SERIES_SQL,
    "run_audit": RUN_AUDIT_SQL,
    "table_scan": TABLE_SCAN_SQL,
    "table_overwrite": TABLE_SCAN_SQL,
    "silver_refresh": CLEAN_READINGS_SQL,
    "gold_refresh": GOLD_REFRESH_SQL,
    "silver_with_lineage": SILVER_WITH_LINEAGE_SQL,
    "extended_quarantine_by_rule": EXTENDED_QUARANTINE_BY_RULE_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "site_daily_power": SITE_DAILY_POWER_SQL,
    "stuck_meter_days": STUCK_METER_DAYS_SQL,
    "ingest_duplicates": INGEST_DUPLICATES_SQL,
    "turbine_availability": TURBINE_AVAILABILITY_SQL,
    "outage_episodes": OUTAGE_EPISODES_SQL,
    "capacity_factors": CAPACITY_FACTORS_SQL,
    "power_curve_deviation": POWER_CURVE_DEVIATION_SQL,
    "rule_set_difference": RULE_SET_DIFFERENCE_SQL,
    "class_limits_refresh": CLASS_LIMITS_REFRESH_SQL,
}
