"""Cleaning and anomaly job whose limits come from the turbine register.

Machines of different classes yield and vary differently, so one power range, one
cap and one anomaly threshold for the whole fleet fit none of them well. Here each
reading is judged by the register entry in force at its instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.operators import anomalies as an
from galeforce.operators import cleaning as cl
from galeforce.operators import quality as q
from galeforce.operators.uptime import with_entry_in_force
from galeforce.plans.layers import LayerTables
from galeforce.sources.tables import overwrite_table
from galeforce.spec import LINEAGE_COLUMNS, RAW_COLUMNS, READINGS, SeriesSpec

CLASS_POWER_RANGE = q.Rule("class_power_range", "power_output <= max_power",
                           "No machine yields more than its class allows; passes where no limit is known")
#: What applies where the register has no entry or no value.
CAP_STD = 3.0
ANOMALY_STD = 2.0


def class_limits_refresh(raw: DataFrame, rules: Sequence[q.Rule], register: DataFrame, tables: LayerTables,
                         spec: SeriesSpec = READINGS) -> DataFrame:
    """Write the quarantine, the cleaned readings and their anomalies; return the anomalies.

    ``class_power_range`` is checked after ``rules``. Means and deviations still cover
    the whole series and the whole day, also where the machine changed; only the
    widths applied to them follow the register. The cleaned table keeps each reading's
    ``turbine_class``, ``cap_std`` and ``anomaly_std``.
    """
    lineage = [c for c in LINEAGE_COLUMNS if c in raw.columns]
    widths = ["turbine_class", "cap_std", "anomaly_std"]
    gated = with_entry_in_force(raw.select(*RAW_COLUMNS, *lineage), register, ["max_power", *widths], spec)
    rules = [*rules, CLASS_POWER_RANGE]
    overwrite_table(q.quarantined_rows(gated, rules).drop(*lineage, "max_power", *widths), tables.quarantine)

    cap = F.coalesce("cap_std", F.lit(CAP_STD))
    cleaned = overwrite_table(cl.clean(q.valid_rows(gated, rules), spec, cap, keep=widths), tables.cleaned)

    threshold = F.coalesce("anomaly_std", F.lit(ANOMALY_STD))
    found = an.detect_anomalies(cleaned, spec, threshold, context=("turbine_class", "wind_speed"))
    first = [spec.time, *spec.series, "turbine_class"]
    return overwrite_table(found.select(*first, *[c for c in found.columns if c not in first]), tables.anomalies)
