"""Behaviour labels for samples from observation intervals.

A sample takes the label of the highest-priority (largest ``obs_seq``)
usable interval of its recording that holds its time, both ends inclusive;
samples no interval holds are ``'unknown'``. The row count never changes.

Spark has no range join, and joining on the recording alone would compare
every sample with every interval of its recording. Intervals are therefore
copied into the fixed time buckets they touch, samples fall into exactly one
bucket, and the join is an equi-join on (recording, bucket) with the time
test as a residual. The winning interval per sample is picked by a window
over the sample key, inside the partitions the join already produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import UNKNOWN, micros
from tagflow.operators.series import TIME_BUCKET_COLUMN

DEFAULT_LABEL_BUCKET_SECONDS = 60


def interval_buckets(intervals: DataFrame, bucket_seconds: int, key: str = "recording_id") -> DataFrame:
    """Usable intervals, one copy per time bucket they touch."""
    width = F.lit(bucket_seconds * 1_000_000)
    s, e = micros("start_time"), micros("end_time")
    return intervals.filter(F.col("usable")).select(
        F.col(key).alias("_o_key"),
        F.col("obs_seq").alias("_o_seq"),
        F.col("behavior").alias("_o_label"),
        s.alias("_o_s"),
        e.alias("_o_e"),
        F.explode(F.sequence(F.floor(s / width), F.floor(e / width))).alias("_o_b"),
    )


def label_samples(
    samples: DataFrame,
    intervals: DataFrame,
    out: str = "behavior",
    key: str = "recording_id",
    ts: str = "ts",
    row_key: str = "sample_id",
    bucket_seconds: int = DEFAULT_LABEL_BUCKET_SECONDS,
    default: str = UNKNOWN,
    offset_seconds: float = 0.0,
) -> DataFrame:
    """Add ``out``: the label of the last-priority interval holding each sample's time.

    ``offset_seconds`` is added to the sample times when they are compared with
    the intervals, for loggers whose clock differs from the observer's; ``ts``
    itself stays as recorded.
    """
    width = F.lit(bucket_seconds * 1_000_000)
    shifted = micros(ts) + F.lit(round(offset_seconds * 1_000_000))
    s = samples.withColumn("_s_us", shifted).withColumn("_s_b", F.floor(F.col("_s_us") / width))
    ib = interval_buckets(intervals, bucket_seconds, key)
    cond = (
        (s[key] == ib["_o_key"])
        & (s["_s_b"] == ib["_o_b"])
        & (s["_s_us"] >= ib["_o_s"])
        & (s["_s_us"] <= ib["_o_e"])
    )
    j = s.join(ib, cond, "left")
    # Rows already partitioned by (key, time bucket) by the numbering keep that partitioning here.
    group = [key, TIME_BUCKET_COLUMN, row_key] if TIME_BUCKET_COLUMN in samples.columns else [key, "_s_b", row_key]
    pick = Window.partitionBy(*group).orderBy(F.col("_o_seq").desc_nulls_last())
    best = j.withColumn("_rank", F.row_number().over(pick)).filter(F.col("_rank") == 1)
    return best.withColumn(out, F.coalesce(F.col("_o_label"), F.lit(default))).drop(
        "_s_us", "_s_b", "_o_key", "_o_seq", "_o_label", "_o_s", "_o_e", "_o_b", "_rank"
    )


def interval_overlaps(intervals: DataFrame, bucket_seconds: int = DEFAULT_LABEL_BUCKET_SECONDS, key: str = "recording_id") -> DataFrame:
    """Seconds shared by every pair of usable intervals of one recording that overlap.

    Pairs ``(a, b)`` with ``a.obs_seq < b.obs_seq`` sharing a positive span;
    touching or disjoint pairs give no row. Pairs meet in every bucket they
    share, so each pair is kept only in the first bucket both touch.
    """
    ib = interval_buckets(intervals, bucket_seconds, key)
    a = ib.select(*[F.col(c).alias(f"a{c}") for c in ib.columns])
    b = ib.select(*[F.col(c).alias(f"b{c}") for c in ib.columns])
    j = a.join(
        b,
        (a["a_o_key"] == b["b_o_key"]) & (a["a_o_b"] == b["b_o_b"]) & (a["a_o_seq"] < b["b_o_seq"]),
    )
    lo = F.greatest("a_o_s", "b_o_s")
    hi = F.least("a_o_e", "b_o_e")
    first_shared = F.floor(lo / F.lit(bucket_seconds * 1_000_000))
    return (
        j.filter((hi > lo) & (F.col("a_o_b") == first_shared))
        .select(
            F.col("a_o_seq").alias("obs_seq_a"),
            F.col("b_o_seq").alias("obs_seq_b"),
            ((hi - lo) / F.lit(1_000_000.0)).alias("overlap_sec"),
        )
    )
