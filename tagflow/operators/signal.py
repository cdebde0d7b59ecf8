"""Per-series signal transforms: statistics per recording joined back to samples.

Each transform computes a few numbers per recording with one aggregation
(partial aggregation on the map side, so a long recording is summed in
parallel) and joins that small per-recording table back onto the samples.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import AXES, micros
from tagflow.operators.series import join_per_series, over_series


def zscore(samples: DataFrame, columns: Sequence[str], out: Sequence[str], key: str = "recording_id", idx: str = "idx") -> DataFrame:
    """(v − mean) / sample deviation per series; unchanged unless the deviation is above 0."""
    stats = samples.groupBy(key).agg(
        F.max(idx).alias("_last_idx"),
        *[F.avg(c).alias(f"_mu_{c}") for c in columns], *[F.stddev_samp(c).alias(f"_sd_{c}") for c in columns]
    )
    j = join_per_series(samples, stats, "_last_idx", [key], idx)
    res = {
        o: F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).otherwise(F.col(c))
        for c, o in zip(columns, out)
    }
    return j.withColumns(res).drop(*[f"_{p}_{c}" for c in columns for p in ("mu", "sd")])


def detrend(samples: DataFrame, columns: Sequence[str], key: str = "recording_id", idx: str = "idx") -> DataFrame:
    """Subtract each series' least-squares line against row position.

    A series with a single usable value has no line; that value becomes 0.
    """
    stats = samples.groupBy(key).agg(
        F.max(idx).alias("_last_idx"),
        *[F.regr_slope(c, idx).alias(f"_b_{c}") for c in columns],
        *[F.regr_intercept(c, idx).alias(f"_a_{c}") for c in columns],
        *[F.avg(c).alias(f"_mu_{c}") for c in columns],
    )
    j = join_per_series(samples, stats, "_last_idx", [key], idx)
    res = {
        c: F.when(F.col(f"_b_{c}").isNull(), F.col(c) - F.col(f"_mu_{c}")).otherwise(
            F.col(c) - (F.col(f"_a_{c}") + F.col(f"_b_{c}") * F.col(idx))
        )
        for c in columns
    }
    return j.withColumns(res).drop(*[f"_{p}_{c}" for c in columns for p in ("a", "b", "mu")])


def orientation_matrices(samples: DataFrame, towards: Sequence[str] = ("z",), key: str = "recording_id", idx: str = "idx",
                         tolerance: float = 1e-3) -> DataFrame:
    """Per series and ``gravity_axis``, the smallest rotation taking the mean acceleration direction to that axis.

    ``turned`` is false, and the matrix empty, where the mean direction g is
    missing or already lies along the axis t: ``|g × t| <= tolerance``.
    """
    complete = F.col("acc_x").isNotNull() & F.col("acc_y").isNotNull() & F.col("acc_z").isNotNull()
    m = samples.groupBy(key).agg(F.max(idx).alias("_last_idx"), *[F.avg(F.when(complete, F.col(f"acc_{a}"))).alias(f"_m{a}") for a in AXES])
    norm = F.sqrt(F.col("_mx") ** 2 + F.col("_my") ** 2 + F.col("_mz") ** 2)
    g = [F.try_divide(F.col(f"_m{a}"), norm) for a in AXES]
    rotations = []
    for target in towards:
        t = [1.0 if a == target else 0.0 for a in AXES]
        v = [g[(i + 1) % 3] * t[(i + 2) % 3] - g[(i + 2) % 3] * t[(i + 1) % 3] for i in range(3)]
        sin2, cos = v[0] ** 2 + v[1] ** 2 + v[2] ** 2, g[AXES.index(target)]
        # Rodrigues: R = cos·I + [v]× + v·vᵀ(1 − cos) / |v|² with v = g × t.
        share = F.try_divide(1 - cos, sin2)
        cross = {(0, 1): -v[2], (1, 0): v[2], (0, 2): v[1], (2, 0): -v[1], (1, 2): -v[0], (2, 1): v[0]}
        r = [(share * v[i] * v[k] + (cos if i == k else cross[i, k])).alias(f"r{i}{k}") for i in range(3) for k in range(3)]
        turned = F.coalesce(F.sqrt(sin2) > tolerance, F.lit(False)).alias("turned")
        rotations.append(F.struct(F.lit(target).alias("gravity_axis"), turned, *r))
    return m.select(key, "_last_idx", F.inline(F.array(*rotations)))


def orient(samples: DataFrame, towards: Sequence[str] = ("z",), key: str = "recording_id", idx: str = "idx") -> DataFrame:
    """Every series rotated so its mean acceleration points along each axis of ``towards`` in turn.

    Adds ``gravity_axis`` and gives one row per sample and axis. A sample with
    a NULL axis gets NULLs, unless its series needs no rotation.
    """
    j = join_per_series(samples, orientation_matrices(samples, towards, key, idx), "_last_idx", [key], idx)
    x, y, z = F.col("acc_x"), F.col("acc_y"), F.col("acc_z")
    res = {f"acc_{a}": F.when(F.col("turned"), F.col(f"r{i}0") * x + F.col(f"r{i}1") * y + F.col(f"r{i}2") * z).otherwise(F.col(f"acc_{a}"))
           for i, a in enumerate(AXES)}
    return j.withColumns(res).drop("turned", *[f"r{i}{k}" for i in range(3) for k in range(3)])


def remove_outliers(samples: DataFrame, columns: Sequence[str], n_std: float = 3.0, key: str = "recording_id",
                    idx: str = "idx") -> DataFrame:
    """Keep rows within mean ± n_std sample deviations, column after column.

    Each column's statistics use the rows kept by the previous columns. NULL
    values, and every row of a series whose deviation is NULL, are dropped.
    """
    kept = samples
    for c in columns:
        stats = kept.groupBy(key).agg(F.avg(c).alias("_mu"), F.stddev_samp(c).alias("_sd"), F.max(idx).alias("_last_idx"))
        j = join_per_series(kept, stats, "_last_idx", [key], idx)
        lo = F.col("_mu") - F.lit(n_std) * F.col("_sd")
        hi = F.col("_mu") + F.lit(n_std) * F.col("_sd")
        kept = j.filter(F.col(c).isNotNull() & F.col("_sd").isNotNull() & (F.col(c) >= lo) & (F.col(c) <= hi)).drop("_mu", "_sd")
    return kept


def gaps(samples: DataFrame, max_gap_seconds: float = 1.0, key: str = "recording_id", idx: str = "idx", ts: str = "ts") -> DataFrame:
    """Pairs of successive samples more than ``max_gap_seconds`` apart."""
    def build(spec):
        return {"gap_start": F.lag(ts, 1).over(spec)}

    g = over_series(samples.select(key, idx, ts), build, [key], idx, 1, 0)
    dur = (micros(ts) - micros("gap_start")) / F.lit(1_000_000.0)
    return g.filter(F.col("gap_start").isNotNull() & (dur > max_gap_seconds)).select(
        key, "gap_start", F.col(ts).alias("gap_end"), dur.alias("gap_duration")
    )


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for an even count).

    Values are first counted per distinct (key, value), so a key holding a
    large share of all rows never has its values gathered in one task; the
    median is read off the running counts of that histogram. NULL values are
    ignored; a key without values gets no row.
    """
    hist = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    by_key = Window.partitionBy(key)
    upto = F.sum("_c").over(by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    h = hist.withColumn("_upto", upto).withColumn("_n", F.sum("_c").over(by_key))
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2)
    # A value covers positions [upto - c, upto); pick the ones covering the two middle positions.
    covers = lambda pos: (F.col("_upto") - F.col("_c") <= pos) & (pos < F.col("_upto"))
    return h.groupBy(key).agg(
        ((F.max(F.when(covers(lo_pos), F.col(value))) + F.max(F.when(covers(hi_pos), F.col(value)))) / 2).alias("median")
    )


def sample_rates(samples: DataFrame, key: str = "recording_id", idx: str = "idx", ts: str = "ts") -> DataFrame:
    """1 / median successive time difference per series; NULL for one sample or a zero median."""
    def build(spec):
        return {"_prev": F.lag(ts, 1).over(spec)}

    d = over_series(samples.select(key, idx, ts), build, [key], idx, 1, 0)
    dt = ((micros(ts) - micros("_prev")) / F.lit(1_000_000.0)).alias("_dt")
    med = exact_median(d.select(key, dt), key, "_dt")
    every = samples.select(key).distinct()
    return every.join(med, key, "left").select(
        key, F.when(F.col("median") > 0, F.lit(1.0) / F.col("median")).cast("double").alias("rate_hz"))


def static_width(rate: Column, fallback: int = 50) -> Column:
    """Static-window width from a sampling rate: rounded half to even, ``fallback`` if NULL, at least 1."""
    return F.greatest(F.lit(1), F.coalesce(F.bround(rate, 0).cast("long"), F.lit(fallback))).cast("long")


# Bins of the resampling grid that are filled at once.
GRID_BINS = 1 << 16


def _each_between(low: Column, high: Column, name: str, df: DataFrame, step: int = 1 << 12) -> DataFrame:
    """One copy of each row per whole number from ``low`` to ``high``, in two steps so that no row holds a long array."""
    some = df.where(low <= high).withColumn("_from", F.explode(F.sequence(low, high, F.lit(step).cast("long"))))
    return some.withColumn(name, F.explode(F.sequence(F.col("_from"), F.least(high, F.col("_from") + step - 1)))).drop("_from")


def resample_bins(
    samples: DataFrame,
    rate_hz: float = 25.0,
    columns: Sequence[str] = ("acc_x", "acc_y", "acc_z"),
    key: str = "recording_id",
    ts: str = "ts",
    grid_bins: int = GRID_BINS,
) -> DataFrame:
    """Means per left-closed bin of ``round(1000 / rate)`` ms, on a gap-free grid.

    Bins are counted from midnight UTC of 1970-01-01 and run from the first
    sample's bin to the last's. A bin without a value takes the linear
    interpolation (by bin position) between the nearest valued bins before and
    after; before the first value it stays NULL and after the last it repeats
    the last value. Columns: key, ``bin_start`` and the means.

    The grid is filled in pieces of ``grid_bins`` bins. A piece knows the
    nearest values on both sides of it, so pieces within a pause of any length
    are spread over tasks like all others.
    """
    width_us = int(round(1000.0 / rate_hz)) * 1000
    binned = samples.withColumn("_bin", F.floor(micros(ts) / F.lit(width_us)).cast("long"))
    occupied = binned.groupBy(key, "_bin").agg(*[F.avg(c).alias(c) for c in columns]).withColumn("_piece", F.floor(F.col("_bin") / grid_bins))

    valued = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_bin").alias("at"), F.col(c).alias("v"))) for c in columns}
    pieces = occupied.groupBy(key, "_piece").agg(
        F.min("_bin").alias("_low"), F.max("_bin").alias("_high"),
        *[f(v).alias(f"{n}_{c}") for c, v in valued.items() for n, f in (("first", F.min), ("last", F.max))])
    upwards, downwards = Window.partitionBy(key).orderBy("_piece"), Window.partitionBy(key).orderBy(F.desc("_piece"))
    earlier, later = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (upwards, downwards))
    linked = pieces.select(
        key, "_piece", F.lead("_piece").over(upwards).alias("_next"),
        F.when(F.lag("_piece").over(upwards).isNull(), F.col("_low")).otherwise(F.col("_piece") * grid_bins).alias("_start"),
        F.when(F.lead("_piece").over(upwards).isNull(), F.col("_high")).otherwise((F.col("_piece") + 1) * grid_bins - 1).alias("_end"),
        *[f"last_{c}" for c in columns],
        *[F.last(f"last_{c}", True).over(earlier).alias(f"before_{c}") for c in columns],
        *[F.last(f"first_{c}", True).over(later).alias(f"after_{c}") for c in columns])
    empty = _each_between(F.col("_piece") + 1, F.col("_next") - 1, "_gap", linked).select(
        key, F.col("_gap").alias("_piece"), (F.col("_gap") * grid_bins).alias("_start"), ((F.col("_gap") + 1) * grid_bins - 1).alias("_end"),
        *[F.coalesce(f"last_{c}", f"before_{c}").alias(f"before_{c}") for c in columns], *[f"after_{c}" for c in columns])
    sides = [F.col(f"{side}_{c}")[f].alias(f"{side}_{f}_{c}") for c in columns for side in ("before", "after") for f in ("at", "v")]
    grid = linked.select(empty.columns).union(empty).select(key, "_piece", "_start", "_end", *sides)

    def fill(piece: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        p = piece.iloc[0]
        start = int(p["_start"])
        bins = np.arange(start, int(p["_end"]) + 1)
        own = own.sort_values("_bin")
        out = {key: p[key], "_bin": bins}
        for c in columns:
            has = own[c].notna().to_numpy()
            at = np.r_[p[f"before_at_{c}"], own["_bin"].to_numpy()[has], p[f"after_at_{c}"]].astype(float) - start
            v = np.r_[p[f"before_v_{c}"], own[c].to_numpy()[has], p[f"after_v_{c}"]].astype(float)
            at, v = at[~np.isnan(at)], v[~np.isnan(at)]
            out[c] = np.interp(bins - start, at, v, left=np.nan) if len(at) else np.nan
        return pd.DataFrame(out)

    schema = f"{key} {samples.schema[key].dataType.simpleString()}, _bin long, " + ", ".join(f"{c} double" for c in columns)
    own = occupied.select(F.col(key).alias("_of"), F.col("_piece").alias("_in"), "_bin", *columns)
    # A small row can stand for a full piece, so pieces are dealt to a set number of tasks, not by their size.
    grid = grid.repartition(int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "_piece")
    filled = grid.groupBy(key, "_piece").cogroup(own.groupBy("_of", "_in")).applyInPandas(fill, schema)
    return filled.select(key, F.timestamp_micros(F.col("_bin") * width_us).alias("bin_start"),
                         *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in columns])


def activity_blocks(samples: DataFrame, block_rows: int, key: str = "recording_id", idx: str = "idx", n_col: str = "n_rec") -> DataFrame:
    """Mean, sample deviation and maximum of total magnitude per full block of rows."""
    mag = F.sqrt(F.col("acc_x") ** 2 + F.col("acc_y") ** 2 + F.col("acc_z") ** 2)
    full = samples.filter(F.col(idx) < F.floor(F.col(n_col) / block_rows) * block_rows)
    b = full.withColumn("window", F.floor(F.col(idx) / block_rows).cast("long")).withColumn("_mag", mag)
    return b.groupBy(key, "window").agg(
        F.avg("_mag").alias("mean_mag"), F.stddev_samp("_mag").alias("std_mag"), F.max("_mag").alias("max_mag")
    ).select(
        key,
        "window",
        (F.col("window") * block_rows).cast("long").alias("start_idx"),
        ((F.col("window") + 1) * block_rows).cast("long").alias("end_idx"),
        "mean_mag",
        "std_mag",
        "max_mag",
    )
