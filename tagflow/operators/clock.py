"""How far each logger's clock is off the clock that observations are timed by.

Each behaviour moves in its own way, so a recording fits its observations best
when both clocks agree. Samples are summarised in short bins by posture and
strength of movement. A bin that lies inside an observation once its time is
shifted adds to that shift's score how much better the observed behaviour
explains the bin than behaviour at large does. The shifts for which a bin lies
inside one observation are a range, so only the two ends of the range are
stored and a running sum over the few shifts gives the scores: the work
grows with bins, not with bins times shifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import micros
from tagflow.operators.labels import DEFAULT_LABEL_BUCKET_SECONDS, interval_buckets

FEATURES = ("posture_x", "posture_y", "posture_z", "strength")
# Smallest movement in g that still counts as more than sensor noise.
NOISE_G = 0.01
# A single bin counts for at most this much, so that rare jolts don't decide.
MAX_BIN_SCORE = 5.0


def movement_bins(samples: DataFrame, bin_us: int) -> DataFrame:
    """Mean of each axis and log of the spread around it, per recording and time bin."""
    spread = sum((F.coalesce(F.var_pop(f"acc_{a}"), F.lit(0.0)) for a in "xyz"), F.lit(NOISE_G**2))
    return samples.groupBy("recording_id", F.floor(micros("ts") / F.lit(bin_us)).alias("bin")).agg(
        *[F.avg(f"acc_{a}").alias(f"posture_{a}") for a in "xyz"], (F.log(spread) / 2).alias("strength"))


def _log_density(prefix: str) -> Column:
    """Log density of a bin under independent normal features, without the constant."""
    terms = [-F.log(f"{prefix}_sd_{f}") - F.pow((F.col(f) - F.col(f"{prefix}_mean_{f}")) / F.col(f"{prefix}_sd_{f}"), 2) / 2 for f in FEATURES]
    return sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.0))


def _moments(prefix: str) -> list[Column]:
    return [c for f in FEATURES for c in (F.avg(f).alias(f"{prefix}_mean_{f}"), F.greatest(F.stddev_pop(f), F.lit(NOISE_G)).alias(f"{prefix}_sd_{f}"))]


def clock_offsets(samples: DataFrame, intervals: DataFrame, max_offset_seconds: float = 10.0, step_seconds: float = 0.25) -> DataFrame:
    """(recording_id, offset_seconds): seconds to add to a recording's sample times, one row per recording.

    Null where no usable interval lies within reach of the samples. Repeated
    samples and observations don't count twice.
    """
    step = round(step_seconds * 1_000_000)
    reach = round(max_offset_seconds / step_seconds)
    seconds = F.make_dt_interval(secs=F.lit(max_offset_seconds))
    bins = movement_bins(samples, step)
    middle = F.col("bin") * step + step // 2

    observed = intervals.where("usable").groupBy("recording_id", "behavior", "start_time", "end_time").agg(F.min("obs_seq").alias("obs_seq"))
    wide = observed.withColumns({"start_time": F.col("start_time") - seconds, "end_time": F.col("end_time") + seconds, "usable": F.lit(True)})
    near = interval_buckets(wide, DEFAULT_LABEL_BUCKET_SECONDS)
    bucket = F.floor(middle / F.lit(DEFAULT_LABEL_BUCKET_SECONDS * 1_000_000))
    pairs = bins.withColumns({"_b": bucket, "_at": middle}).join(
        near, (F.col("recording_id") == F.col("_o_key")) & (F.col("_b") == F.col("_o_b")) & F.col("_at").between(F.col("_o_s"), F.col("_o_e")))
    full = F.lit(round(max_offset_seconds * 1_000_000))
    first = F.greatest(F.ceil((F.col("_o_s") + full - F.col("_at")) / F.lit(step)), F.lit(-reach))
    last = F.least(F.floor((F.col("_o_e") - full - F.col("_at")) / F.lit(step)), F.lit(reach))
    pairs = pairs.withColumns({"first": first, "last": last}).where("first <= last")

    # One row per behaviour, and one for all of them.
    held = pairs.where("first <= 0 and last >= 0")
    models = held.groupBy("_o_label").agg(*_moments("own"))
    pairs = pairs.join(F.broadcast(models), "_o_label").crossJoin(F.broadcast(held.agg(*_moments("all"))))
    score = F.greatest(F.least(_log_density("own") - _log_density("all"), F.lit(MAX_BIN_SCORE)), F.lit(-MAX_BIN_SCORE))
    ends = F.array(F.struct(F.col("first").alias("shift"), score.alias("gain")), F.struct((F.col("last") + 1).alias("shift"), (-score).alias("gain")))
    gains = pairs.select("recording_id", F.explode(ends).alias("end")).groupBy("recording_id", "end.shift").agg(F.sum("end.gain").alias("gain"))
    total = F.sum("gain").over(Window.partitionBy("recording_id").orderBy("shift"))
    best = gains.withColumn("total", total).where(F.col("shift") <= reach).groupBy("recording_id").agg(
        F.max_by("shift", F.struct("total", -F.abs("shift"), "shift")).alias("shift"))
    return samples.select("recording_id").distinct().join(best, "recording_id", "left").select(
        "recording_id", (F.col("shift") * step_seconds).alias("offset_seconds"))
