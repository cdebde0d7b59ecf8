"""Zero-phase Butterworth filter jobs over the raw axes of every recording.

Loggers sample at different rates, so each recording is filtered at its own:
the rate is estimated from its time steps, rounded to whole hertz and sent
along with the samples, whose tasks design the filter for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators.filters import Design, filter_series, response_rows
from tagflow.operators.series import join_per_series
from tagflow.operators.signal import sample_rates
from tagflow.plans.inputs import Inputs

DEFAULT_RATE_HZ = 25
ORDER = 4


def filter_at_own_rate(samples: DataFrame, cutoff: float | tuple[float, float], btype: str) -> DataFrame:
    """Filter numbered samples (recording_id, idx, ts, n_rec and axes) with cut-offs in hertz."""
    design = Design(ORDER, cutoff if isinstance(cutoff, tuple) else (cutoff,), btype)
    rate = F.greatest(F.lit(1), F.coalesce(F.bround("rate_hz", 0).cast("int"), F.lit(DEFAULT_RATE_HZ)))
    last = samples.groupBy("recording_id").agg(F.max("idx").alias("_last_idx"))
    rates = sample_rates(samples).join(last, "recording_id").select("recording_id", "_last_idx", rate.alias("rate"))
    rates = rates.withColumn("margin", response_rows(design, F.col("rate")))
    return filter_series(join_per_series(samples, rates, "_last_idx"), design)


def lowpass_filter(spark: SparkSession, data_dir: str, cutoff: float = 5.0) -> DataFrame:
    """Zero-phase fourth-order low-pass at ``cutoff`` Hz of each axis per recording."""
    return filter_at_own_rate(Inputs(spark, data_dir).samples, cutoff, "low")


def highpass_filter(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Zero-phase fourth-order high-pass at ``cutoff`` Hz of each axis per recording."""
    return filter_at_own_rate(Inputs(spark, data_dir).samples, cutoff, "high")


def bandpass_filter(spark: SparkSession, data_dir: str, low: float = 0.5, high: float = 10.0) -> DataFrame:
    """Zero-phase fourth-order band-pass from ``low`` to ``high`` Hz of each axis per recording."""
    return filter_at_own_rate(Inputs(spark, data_dir).samples, (low, high), "band")
