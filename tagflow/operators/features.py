"""Per-window features of tri-axial acceleration.

One ``groupBy`` per window computes the moments with built-in aggregates and
keeps the window's samples as a small ordered array per axis. Order
statistics, zero crossings and spectra are then computed from those arrays:
quantiles and crossings with built-in array functions, power spectra with an
Arrow-batched pandas UDF that runs one vectorised FFT per batch of windows.

Per axis (``acc_<axis>_<name>``): mean, median, std (population), min, max,
range, q25, q75, iqr, skew, kurtosis, zcr, energy, rms, dominant_freq,
dominant_power, spectral_entropy, power_low, power_mid, power_high. Across
axes: vedba (mean total magnitude) and corr_xy, corr_xz, corr_yz. That is 64.
A window with a NULL on an axis gets NULL for that axis' features.

``series_features`` gives the whole table at once: tasks take blocks of
neighbouring windows of one series and cut the windows out of them, so samples
are neither copied nor grouped per window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.functions.expressions import AXES, UNKNOWN, norm3

TIME_FEATURES = ("mean", "median", "std", "min", "max", "range", "q25", "q75", "iqr", "skew", "kurtosis", "zcr", "energy", "rms")
CROSS_FEATURES = ("vedba", "corr_xy", "corr_xz", "corr_yz")
SPECTRAL_FEATURES = ("dominant_freq", "dominant_power", "spectral_entropy", "power_low", "power_mid", "power_high")
# Frequency bands in Hz: low [0, 2) with the constant term, mid [2, 5), high from 5 up to Nyquist.
BAND_EDGES_HZ = (2.0, 5.0)

FEATURE_COLUMNS = tuple(
    [f"acc_{a}_{f}" for a in AXES for f in TIME_FEATURES]
    + list(CROSS_FEATURES)
    + [f"acc_{a}_{f}" for a in AXES for f in SPECTRAL_FEATURES]
)

#: Windows that are cut out of one block of samples.
BLOCK_WINDOWS = 1 << 10


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def power_spectrum_udf(values: pd.Series) -> pd.Series:
    """Squared DFT magnitude for k = 0 … n div 2 of each array; no taper or scaling.

    NULL arrays stay NULL. Arrays of equal length are transformed together.
    """
    out = pd.Series([None] * len(values), index=values.index, dtype=object)
    lengths = values.map(lambda v: -1 if v is None else len(v))
    for n in lengths.unique():
        if n <= 0:
            continue
        pos = np.flatnonzero(lengths.to_numpy() == n)
        block = np.stack(values.iloc[pos].to_numpy()).astype(np.float64)
        power = np.abs(np.fft.rfft(block, axis=1)) ** 2
        out.iloc[pos] = list(power)
    return out


def window_signals(
    members: DataFrame,
    keys: Sequence[str] = ("recording_id", "window_id"),
    idx: str = "idx",
    axes: Sequence[str] = AXES,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per window: size, per-axis moments and ordered value arrays ``_v_<axis>``."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in axes:
        c = F.col(f"acc_{a}")
        aggs += [
            F.count(c).alias(f"_cnt_{a}"),
            F.avg(c).alias(f"_mean_{a}"),
            F.stddev_pop(c).alias(f"_std_{a}"),
            F.min(c).alias(f"_min_{a}"),
            F.max(c).alias(f"_max_{a}"),
            F.skewness(c).alias(f"_skew_{a}"),
            F.kurtosis(c).alias(f"_kurt_{a}"),
            F.sum(c * c).alias(f"_energy_{a}"),
        ]
    pairs = [("x", "y"), ("x", "z"), ("y", "z")]
    for p, q in pairs:
        aggs.append(F.covar_pop(f"acc_{p}", f"acc_{q}").alias(f"_cov_{p}{q}"))
    mag = norm3("acc_x", "acc_y", "acc_z")
    aggs += [F.avg(mag).alias("_vedba"), F.count(mag).alias("_cnt_mag")]
    rows = F.sort_array(F.collect_list(F.struct(F.col(idx).alias("i"), *[F.col(f"acc_{a}").alias(a) for a in axes])))
    aggs.append(rows.alias("_rows"))
    agg = members.groupBy(*keys).agg(*aggs, *extra)
    arrays = {f"_v_{a}": F.transform("_rows", _field(a)) for a in axes}
    return agg.withColumns(arrays).drop("_rows")


def _field(name: str):
    """A one-argument lambda reading struct field ``name`` (for ``transform``)."""
    return lambda r: r[name]


def _valid(a: str) -> Column:
    return F.col(f"_cnt_{a}") == F.col("_n")


def _null_unless(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def _quantile(sorted_values: Column, n: Column, q: float) -> Column:
    pos = (n - 1) * F.lit(q)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    v_lo = F.get(sorted_values, lo)
    v_hi = F.coalesce(F.get(sorted_values, lo + 1), v_lo)
    return v_lo + frac * (v_hi - v_lo)


def _zero_crossings(values: Column, n: Column) -> Column:
    rest = F.slice(values, 2, F.greatest(n - 1, F.lit(0)))
    head = F.slice(values, 1, F.greatest(n - 1, F.lit(0)))
    flags = F.zip_with(rest, head, lambda cur, prev: F.when(F.signum(cur) != F.signum(prev), 1).otherwise(0))
    return F.aggregate(flags, F.lit(0).cast("long"), lambda acc, f: acc + f)


def time_features(sig: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Add the 14 time-domain features per axis to ``window_signals`` output."""
    n = F.col("_n")
    cols: dict[str, Column] = {}
    for a in axes:
        ok = _valid(a)
        flat = F.col(f"_max_{a}") == F.col(f"_min_{a}")
        s = F.array_sort(f"_v_{a}")
        q25, q75 = _quantile(s, n, 0.25), _quantile(s, n, 0.75)
        energy = F.col(f"_energy_{a}")
        cols.update({
            f"acc_{a}_mean": _null_unless(ok, F.col(f"_mean_{a}")),
            f"acc_{a}_median": _null_unless(ok, _quantile(s, n, 0.5)),
            f"acc_{a}_std": _null_unless(ok, F.col(f"_std_{a}")),
            f"acc_{a}_min": _null_unless(ok, F.col(f"_min_{a}")),
            f"acc_{a}_max": _null_unless(ok, F.col(f"_max_{a}")),
            f"acc_{a}_range": _null_unless(ok, F.col(f"_max_{a}") - F.col(f"_min_{a}")),
            f"acc_{a}_q25": _null_unless(ok, q25),
            f"acc_{a}_q75": _null_unless(ok, q75),
            f"acc_{a}_iqr": _null_unless(ok, q75 - q25),
            f"acc_{a}_skew": _null_unless(ok & ~flat, F.col(f"_skew_{a}")),
            f"acc_{a}_kurtosis": _null_unless(ok & ~flat, F.col(f"_kurt_{a}")),
            f"acc_{a}_zcr": _null_unless(ok, _zero_crossings(F.col(f"_v_{a}"), n)),
            f"acc_{a}_energy": _null_unless(ok, energy),
            f"acc_{a}_rms": _null_unless(ok, F.sqrt(energy / n)),
        })
    return sig.withColumns(cols)


def cross_features(sig: DataFrame) -> DataFrame:
    """Add mean total magnitude and the pairwise Pearson correlations."""
    cols = {"vedba": _null_unless(F.col("_cnt_mag") == F.col("_n"), F.col("_vedba"))}
    for p, q in (("x", "y"), ("x", "z"), ("y", "z")):
        ok = _valid(p) & _valid(q)
        flat = (F.col(f"_max_{p}") == F.col(f"_min_{p}")) | (F.col(f"_max_{q}") == F.col(f"_min_{q}"))
        r = F.try_divide(F.col(f"_cov_{p}{q}"), F.col(f"_std_{p}") * F.col(f"_std_{q}"))
        cols[f"corr_{p}{q}"] = _null_unless(ok & ~flat, r)
    return sig.withColumns(cols)


def spectra(sig: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Add ``_power_<axis>``: the power spectrum of each axis (NULL if the axis has a NULL)."""
    return sig.withColumns({f"_power_{a}": power_spectrum_udf(_null_unless(_valid(a), F.col(f"_v_{a}"))) for a in axes})


def band_limits(size: int, rate_hz: float) -> tuple[int, int, int]:
    """Bin counts: bins below the low edge, below the mid edge, and all bins."""
    bins = size // 2 + 1
    low = sum(1 for k in range(bins) if k * rate_hz / size < BAND_EDGES_HZ[0])
    mid = sum(1 for k in range(bins) if k * rate_hz / size < BAND_EDGES_HZ[1])
    return low, mid, bins


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def spectral_features(sig: DataFrame, size: int, rate_hz: float, axes: Sequence[str] = AXES) -> DataFrame:
    """Add dominant frequency and power, spectral entropy and band powers per axis.

    The dominant bin excludes k = 0 and takes the smallest k on ties; a flat
    window reports k = 1 with power 0. Entropy (bits) includes k = 0 and is 0
    for a window without power.
    """
    low, mid, bins = band_limits(size, rate_hz)
    cols: dict[str, Column] = {}
    for a in axes:
        p = F.col(f"_power_{a}")
        flat = F.col(f"_max_{a}") == F.col(f"_min_{a}")
        ac = F.slice(p, 2, bins - 1)
        k = F.array_position(ac, F.array_max(ac))
        total = _array_sum(p)
        entropy = F.aggregate(
            F.filter(p, lambda v: v > 0),
            F.lit(0.0),
            lambda acc, v: acc - (v / total) * F.log2(v / total),
        )
        cols.update({
            f"acc_{a}_dominant_freq": F.when(p.isNull(), None).when(flat, F.lit(rate_hz / size)).otherwise(k * F.lit(rate_hz / size)),
            f"acc_{a}_dominant_power": F.when(p.isNull(), None).when(flat, F.lit(0.0)).otherwise(F.array_max(ac)),
            f"acc_{a}_spectral_entropy": F.when(p.isNull(), None).when(total == 0, F.lit(0.0)).otherwise(entropy),
            f"acc_{a}_power_low": _array_sum(F.slice(p, 1, low)) if low > 0 else F.when(p.isNotNull(), F.lit(0.0)),
            f"acc_{a}_power_mid": _array_sum(F.slice(p, low + 1, mid - low)) if mid > low else F.when(p.isNotNull(), F.lit(0.0)),
            f"acc_{a}_power_high": _array_sum(F.slice(p, mid + 1, bins - mid)) if bins > mid else F.when(p.isNotNull(), F.lit(0.0)),
        })
    return sig.withColumns(cols)


def all_features(members: DataFrame, size: int, rate_hz: float, extra: Sequence[Column] = ()) -> DataFrame:
    """The 64 features and the ``extra`` aggregates of every full window, keyed by recording and window."""
    sig = window_signals(members, extra=extra).filter(F.col("_n") == F.lit(size))
    return drop_internal(spectral_features(spectra(cross_features(time_features(sig))), size, rate_hz))


def majority_labels(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most frequent code of each row and its count, ties to the smallest; negative codes are no labels."""
    ordered = np.sort(labels, axis=1)
    at = np.arange(labels.shape[1])
    begins = np.ones(labels.shape, dtype=bool)
    begins[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    runs = np.where(ordered < 0, 0, at + 1 - np.maximum.accumulate(np.where(begins, at, 0), axis=1))
    best = runs.argmax(axis=1)[:, None]
    return np.take_along_axis(ordered, best, axis=1)[:, 0], np.take_along_axis(runs, best, axis=1)[:, 0]


def _quantiles(ordered: np.ndarray, q: float) -> np.ndarray:
    pos = (ordered.shape[1] - 1) * q
    lo = int(pos)
    low, high = ordered[:, lo], ordered[:, min(lo + 1, ordered.shape[1] - 1)]
    return low + (pos - lo) * (high - low)


def _axis_features(x: np.ndarray, rate_hz: float) -> dict[str, np.ndarray]:
    """Features of one axis for windows in rows; ``deviation`` holds the values less their mean."""
    size = x.shape[1]
    # Relative to the first value, so that a flat window deviates by exactly 0.
    shifted = x - x[:, :1]
    offset = shifted.mean(axis=1)
    d = shifted - offset[:, None]
    square = d * d
    m2, m3, m4 = square.mean(axis=1), (square * d).mean(axis=1), (square * square).mean(axis=1)
    ordered = np.sort(x, axis=1)
    low, high, energy = np.fmin.reduce(x, axis=1), x.max(axis=1), (x * x).sum(axis=1)
    q25, q75 = _quantiles(ordered, 0.25), _quantiles(ordered, 0.75)
    sign = np.sign(x)
    power = np.abs(np.fft.rfft(x, axis=1)) ** 2
    to_low, to_mid, _ = band_limits(size, rate_hz)
    flat = high == low
    peaks = power.copy()
    peaks[:, 0] = -1.0
    k = peaks.argmax(axis=1)
    total = power.sum(axis=1)
    share = power / np.where(total == 0, 1.0, total)[:, None]
    return {
        "mean": x[:, 0] + offset, "median": _quantiles(ordered, 0.5), "std": np.sqrt(m2), "min": low, "max": high, "range": high - low,
        "q25": q25, "q75": q75, "iqr": q75 - q25, "skew": m3 / m2 ** 1.5, "kurtosis": m4 / (m2 * m2) - 3.0,
        "zcr": (sign[:, 1:] != sign[:, :-1]).sum(axis=1).astype(np.float64), "energy": energy, "rms": np.sqrt(energy / size),
        "dominant_freq": np.where(flat, 1, k) * (rate_hz / size), "dominant_power": np.where(flat, 0.0, peaks.max(axis=1)),
        "spectral_entropy": -(share * np.log2(np.where(share > 0, share, 1.0))).sum(axis=1),
        "power_low": power[:, :to_low].sum(axis=1), "power_mid": power[:, to_low:to_mid].sum(axis=1), "power_high": power[:, to_mid:].sum(axis=1),
        "deviation": d,
    }


def feature_arrays(axes: dict[str, np.ndarray], known: dict[str, np.ndarray], rate_hz: float) -> dict[str, pa.Array]:
    """The 64 features of windows in rows; ``known`` tells which windows have all values of an axis."""
    with np.errstate(all="ignore"):
        found = {a: _axis_features(x, rate_hz) for a, x in axes.items()}
        varies = {a: known[a] & (f["max"] != f["min"]) for a, f in found.items()}
        out = {f"acc_{a}_{name}": pa.array(f[name], mask=~(varies if name in ("skew", "kurtosis") else known)[a])
               for a, f in found.items() for name in TIME_FEATURES + SPECTRAL_FEATURES}
        magnitude = np.sqrt(sum(x * x for x in axes.values())).mean(axis=1)
        out["vedba"] = pa.array(magnitude, mask=~np.logical_and.reduce(list(known.values())))
        for p, q in (("x", "y"), ("x", "z"), ("y", "z")):
            spread = found[p]["std"] * found[q]["std"]
            r = (found[p]["deviation"] * found[q]["deviation"]).mean(axis=1) / spread
            out[f"corr_{p}{q}"] = pa.array(r, mask=~(varies[p] & varies[q] & (spread != 0)))
    return out


def series_features(samples: DataFrame, size: int, step: int, rate_hz: float, min_purity: float = 0.0, drop_unknown: bool = False,
                    key: str = "recording_id") -> DataFrame:
    """The 64 features of every full sliding window, with its majority label, the label's share and the first sample's time.

    ``samples`` holds ``key, idx, ts, behavior`` and ``acc_*``; a
    ``subject_id`` is taken from the first sample. Windows whose label covers
    less than ``min_purity``, or is unknown with ``drop_unknown``, are left out.
    """
    carried = [c for c in ("subject_id",) if c in samples.columns]
    i = F.col("idx")
    first = F.greatest(F.lit(0), F.ceil((i - F.lit(size - 1)) / F.lit(step))).cast("long")
    last = F.floor(i / F.lit(step)).cast("long")
    blocks = F.sequence(F.floor(first / F.lit(BLOCK_WINDOWS)), F.floor(last / F.lit(BLOCK_WINDOWS)))
    rows = samples.where(first <= last).select(
        key, "idx", F.unix_micros("ts").alias("_us"), "behavior", *[f"acc_{a}" for a in AXES], *carried, F.explode(blocks).alias("_block"))

    def cut(block: pa.Table) -> pa.Table:
        number = block["_block"][0].as_py()
        pos = block["idx"].to_numpy() - number * BLOCK_WINDOWS * step
        length = (BLOCK_WINDOWS - 1) * step + size
        row = np.zeros(length, dtype=np.int64)
        row[pos] = np.arange(len(pos))
        once = np.bincount(pos, minlength=length) == 1
        window = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(once, size)[::step].all(axis=1))
        members = row[window[:, None] * step + np.arange(size)]

        coded = block["behavior"].combine_chunks().dictionary_encode()
        names = coded.dictionary.to_pylist()
        ranked = sorted(names)
        rank = {name: r for r, name in enumerate(ranked)}
        codes = np.array([*(rank[name] for name in names), -1], dtype=np.int32)[coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)]
        label, count = majority_labels(codes[members])
        keep = count / size >= min_purity
        if drop_unknown:
            keep &= (label >= 0) & (label != rank.get(UNKNOWN, -1))
        window, members, label, count = window[keep], members[keep], label[keep], count[keep]

        values, known = {}, {}
        for a in AXES:
            column = block[f"acc_{a}"].combine_chunks()
            values[a] = column.to_numpy(zero_copy_only=False)[members]
            known[a] = column.is_valid().to_numpy(zero_copy_only=False)[members].all(axis=1)
        begin = pa.array(members[:, 0])
        features = feature_arrays(values, known, rate_hz)
        return pa.table({
            key: block[key].take(begin), "window_id": pa.array(window + number * BLOCK_WINDOWS), "_us": block["_us"].take(begin),
            "behavior": pa.array([ranked[c] if c >= 0 else None for c in label], pa.string()), "label_purity": pa.array(count / size),
            **{c: block[c].take(begin) for c in carried}, **{f: features[f] for f in FEATURE_COLUMNS}})

    kept = [f"`{c}` {samples.schema[c].dataType.simpleString()}" for c in (key, *carried)]
    schema = ", ".join([kept[0], "window_id long, _us long, behavior string, label_purity double", *kept[1:], *[f"{f} double" for f in FEATURE_COLUMNS]])
    table = rows.groupBy(key, "_block").applyInArrow(cut, schema)
    return table.withColumn("timestamp", F.timestamp_micros("_us")).drop("_us")


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])
