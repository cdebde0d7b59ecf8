"""Segmentation of ordered series into windows.

Windows count rows, not time, so they may span recording gaps. A window is
identified by ``(recording_id, window_id)``; membership rows carry ``idx``.
Every window holds a bounded number of rows, so grouping by window spreads
even the longest recording over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tagflow.operators.series import DEFAULT_CHUNK_ROWS, number_rows, over_series


def window_size(seconds: float, rate_hz: float) -> int:
    """Rows per window: ``int(seconds · rate)``."""
    return int(seconds * rate_hz)


def window_step(size: int, overlap: float) -> int:
    """Rows between window starts: ``max(1, int(size · (1 − overlap)))``."""
    return max(1, int(size * (1.0 - overlap)))


def sliding_window_members(
    samples: DataFrame,
    size: int,
    step: int,
    n_col: str | None = "n_rec",
    idx: str = "idx",
) -> DataFrame:
    """One row per (sample, full window holding it).

    Window ``w`` covers ``[w·step, w·step + size)`` and exists when it fits in
    the series (``w·step + size <= n``). Adds ``window_id``,
    ``window_start_idx`` and exclusive ``window_end_idx``. Without ``n_col``
    the rows of the partial last windows stay; since positions are dense, a
    caller that aggregates per window keeps the windows with ``size`` rows.
    """
    i = F.col(idx)
    lo = F.greatest(F.lit(0), F.ceil((i - F.lit(size - 1)) / F.lit(step))).cast("long")
    hi = F.floor(i / F.lit(step)).cast("long")
    ids = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))
    members = samples.withColumn("window_id", F.explode(ids))
    start = F.col("window_id") * F.lit(step)
    if n_col is not None:
        members = members.filter(start + F.lit(size) <= F.col(n_col))
    return (
        members
        .withColumn("window_start_idx", start.cast("long"))
        .withColumn("window_end_idx", (start + F.lit(size)).cast("long"))
    )


def tumbling_window_members(samples: DataFrame, size: int, n_col: str = "n_rec", idx: str = "idx") -> DataFrame:
    """Blocks of ``size`` consecutive rows; rows of the partial last block get none."""
    full = F.floor(F.col(n_col) / F.lit(size)) * F.lit(size)
    return samples.filter(F.col(idx) < full).withColumn("window_id", F.floor(F.col(idx) / F.lit(size)).cast("long"))


def fixed_count_windows(series_lengths: DataFrame, size: int, count: int, key: str = "recording_id", n_col: str = "n_rec") -> DataFrame:
    """Up to ``count`` full windows per series, starting at multiples of an even step.

    The step is ``max(1, (n − size + 1) div count)``; a window exists when it fits.
    """
    n = F.col(n_col)
    step = F.greatest(F.lit(1), F.floor((n - F.lit(size) + 1) / F.lit(count))).cast("long")
    w = series_lengths.filter(n >= size).select(key, n_col, step.alias("_step"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("window_id"))
    start = F.col("window_id") * F.col("_step")
    return w.filter(start + F.lit(size) <= n).select(
        key, F.col("window_id").cast("long").alias("window_id"), start.cast("long").alias("start_idx"), (start + F.lit(size)).cast("long").alias("end_idx")
    )


def event_window_members(events: DataFrame, before: int, after: int, n_col: str = "n_rec", key: str = "recording_id", idx: str = "idx") -> DataFrame:
    """Rows ``e − before … e + after`` around each event row at ``e``, clipped to the series.

    Positions are dense, so members are generated from the event row alone.
    """
    lo = F.greatest(F.lit(0), F.col(idx) - F.lit(before))
    hi = F.least(F.col(n_col) - 1, F.col(idx) + F.lit(after))
    return events.select(key, F.col(idx).alias("event_idx"), F.explode(F.sequence(lo, hi)).alias(idx))


def label_runs(
    samples: DataFrame,
    label: str = "behavior",
    min_rows: int = 1,
    key: str = "recording_id",
    idx: str = "idx",
    n_col: str = "n_rec",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Maximal runs of one label with at least ``min_rows`` rows.

    A NULL label is a run of its own. Runs are found from their first rows
    alone: a run starts where the label differs from the previous row's, and
    ends where the next run starts. Kept runs are numbered from 0 per series
    after the length filter. Columns: key, ``segment_id``, label,
    ``segment_start``, exclusive ``segment_end``, ``n_rows``.
    """
    def starts(spec: WindowSpec) -> dict[str, Column]:
        prev = F.lag(label, 1).over(spec)
        prev_exists = F.lag(idx, 1).over(spec).isNotNull()
        new_run = (~prev_exists) | F.col(label).isNull() | prev.isNull() | (F.col(label) != prev)
        return {"_run_start": new_run}

    flagged = over_series(samples.select(key, idx, label, n_col), starts, [key], idx, 1, 0, chunk_rows)
    heads = flagged.filter("_run_start").select(key, F.col(idx).alias("segment_start"), label, n_col)
    heads = number_rows(heads, [key], F.floor(F.col("segment_start") / F.lit(chunk_rows)), ["segment_start"], out="_run_no")

    def ends(spec: WindowSpec) -> dict[str, Column]:
        return {"segment_end": F.coalesce(F.lead("segment_start", 1).over(spec), F.col(n_col))}

    runs = over_series(heads, ends, [key], "_run_no", 0, 1, chunk_rows)
    runs = runs.withColumn("n_rows", (F.col("segment_end") - F.col("segment_start")).cast("long"))
    kept = runs.filter(F.col("n_rows") >= min_rows)
    kept = number_rows(kept, [key], F.floor(F.col("segment_start") / F.lit(chunk_rows)), ["segment_start"], out="segment_id")
    return kept.select(key, "segment_id", label, "segment_start", F.col("segment_end").cast("long").alias("segment_end"), "n_rows")


def window_labels(
    members: DataFrame,
    label: str = "behavior",
    keys: Sequence[str] = ("recording_id", "window_id"),
    idx: str = "idx",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Label make-up of each window: majority (ties to the smallest), first, last, centre.

    ``label_purity`` is the share of non-null labels equal to the majority;
    ``top_share`` is the majority's count over all rows. The centre is the
    member at position ``size div 2``. Windows are bounded, so the ordered
    label list per window is small.
    """
    agg = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("size"),
        F.mode(label, True).alias("majority"),
        F.min_by(label, idx).alias("start_label"),
        F.max_by(label, idx).alias("end_label"),
        F.sort_array(F.collect_list(F.struct(F.col(idx).alias("i"), F.col(label).alias("l")))).alias("_pairs"),
        F.count_distinct(label).alias("n_labels"),
        *extra,
    )
    labels = F.transform("_pairs", lambda p: p["l"])
    top = F.size(F.filter(labels, lambda x: x == F.col("majority")))
    non_null = F.size(F.filter(labels, lambda x: x.isNotNull()))
    return agg.withColumns({
        "center_label": F.get(labels, (F.col("size") / 2).cast("int")),
        "label_purity": F.try_divide(top, non_null),
        "top_share": F.try_divide(top, F.col("size")),
    }).drop("_pairs")
