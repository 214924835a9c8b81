"""Row counts for each stage of a quality, cleaning and publishing run.

The cleaned readings are materialised once (a reliable checkpoint in the
shared folder) with two marker columns, so every later count is a cheap
aggregate over that result instead of a recomputation of the whole chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.operators import anomalies as an
from galeforce.operators import cleaning as cl
from galeforce.operators import quality as q
from galeforce.operators import summaries as sm
from galeforce.session import shared_dir
from galeforce.spec import RAW_COLUMNS, READINGS, SeriesSpec

STAGES = (
    "input",
    "quarantined",
    "valid",
    "duplicates_removed",
    "cleaned",
    "power_filled",
    "power_capped",
    "daily_rows",
    "anomalies",
    "anomaly_series",
)


def run_audit(raw: DataFrame, rules: Sequence[q.Rule], spec: SeriesSpec = READINGS, n_std: float = 3.0) -> DataFrame:
    """``stage, row_count`` for every stage of the run, exact.

    The counts are scalars computed by Spark aggregates; only those ten
    numbers reach the driver.
    """
    shared_dir(raw.sparkSession)
    gated = raw.select(*RAW_COLUMNS, *[c for c in spec.lineage if c in raw.columns])
    q.check_rules(gated, rules)
    gate = gated.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(~q.passes_all(rules)).alias("quarantined"),
    )

    deduped = cl.dedup_latest(q.valid_rows(gated, rules), spec).select(*spec.reading_columns)
    x = F.col(spec.target)
    b = cl.with_bucket(deduped, spec).withColumn("_was_null", x.isNull())
    cleaned = cl.fill_bucketed(b, spec, "impute", n_std=n_std, flag_capped="_capped").checkpoint()

    work = cleaned.agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if(F.col("_was_null") & x.isNotNull()).alias("power_filled"),
        F.count_if(F.col("_capped")).alias("power_capped"),
    )
    plain = cleaned.drop("_was_null", "_capped")
    daily = sm.daily_summary(plain, spec).agg(F.count(F.lit(1)).alias("daily_rows"))
    found = an.anomaly_summary(an.detect_anomalies(plain, spec), spec).agg(
        F.coalesce(F.sum("anomaly_count"), F.lit(0)).alias("anomalies"),
        F.count(F.lit(1)).alias("anomaly_series"),
    )

    counts = {**gate.first().asDict(), **work.first().asDict(), **daily.first().asDict(),
              **found.first().asDict()}
    counts["valid"] = counts["input"] - counts["quarantined"]
    counts["duplicates_removed"] = counts["valid"] - counts["cleaned"]
    return raw.sparkSession.createDataFrame([(s, int(counts[s])) for s in STAGES], "stage string, row_count bigint")
