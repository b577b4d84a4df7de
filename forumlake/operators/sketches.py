"""Approximate aggregates with stated error bounds.

* Distinct counts use theta sketches. Sets of up to ``2 ** DISTINCT_LOG_ENTRIES``
  values are counted exactly; beyond that the relative standard error is under
  1%, so a 5% bound is over six standard errors.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``); with
  accuracy ``A`` the rank error is at most ``n / A``.

Both merge partial sketches map-side, so a hot group never ships its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTINCT_LOG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column, log_entries: int = DISTINCT_LOG_ENTRIES) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).cast("double")


def approx_quantiles(c: Column, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(c, qs, accuracy)
