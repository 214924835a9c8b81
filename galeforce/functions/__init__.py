"""Column expressions shared by the operators; all are JVM-side built-ins."""

from galeforce.functions.columns import (
    bucket_key,
    day_slice,
    in_range,
    round_half_up,
    utc_day,
)

__all__ = ["bucket_key", "day_slice", "in_range", "round_half_up", "utc_day"]
