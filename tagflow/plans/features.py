"""Per-window feature jobs over calibrated acceleration.

Samples are calibrated, cut into full sliding windows of ``N`` rows every
``S`` rows (defaults: one second at 50 Hz, half overlap, so N = 50 and
S = 25) and reduced with one aggregation per window. Each public job here
returns one family of features, one row per window and axis; the feature
table joins all 64 of them with the window's label and subject.

The sliding-window membership multiplies rows by ``N / S``; it is generated
by ``explode`` inside the scan stage and shuffled once, by window key, into
the per-window aggregate. No window is larger than ``N`` rows, so even a
recording holding a third of all samples spreads over many tasks. The feature
table needs every family at once and is cut from blocks of samples instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.expressions import AXES
from tagflow.operators.features import (
    FEATURE_COLUMNS,
    cross_features,
    series_features,
    spectra,
    spectral_features,
    time_features,
    window_signals,
)
from tagflow.operators.windows import sliding_window_members
from tagflow.plans.inputs import Inputs
from tagflow.plans.sql import CALIBRATED_CTE, axis_values_cte, window_members_cte, with_ctes

WINDOW_ROWS = 50
WINDOW_STEP = 25
RATE_HZ = 50.0
MIN_PURITY = 0.8
KEYS = ("recording_id", "window_id")


def calibrated_window_signals(inputs: Inputs, size: int = WINDOW_ROWS, step: int = WINDOW_STEP) -> DataFrame:
    """One row per full sliding window of calibrated samples, with moments and value arrays."""
    s = inputs.calibrated.select("recording_id", "idx", "n_rec", "acc_x", "acc_y", "acc_z")
    return window_signals(sliding_window_members(s, size, step))


def per_axis(df: DataFrame, names: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Turn ``acc_<axis>_<name>`` columns into one row per axis with columns ``names``."""
    rows = [
        F.struct(F.lit(a).alias("axis"), *[F.col(f"acc_{a}_{n}").alias(n) for n in names])
        for a in AXES
    ]
    return df.select(*keys, F.explode(F.array(*rows)).alias("_a")).select(*keys, "_a.*")


def _time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_features(calibrated_window_signals(Inputs(spark, data_dir)))


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, population deviation, minimum, maximum and range per window and axis."""
    return per_axis(_time_features(spark, data_dir), ("mean", "median", "std", "min", "max", "range"))


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolated lower and upper quartiles and their range per window and axis."""
    return per_axis(_time_features(spark, data_dir), ("q25", "q75", "iqr"))


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biased skewness and excess kurtosis per window and axis; NULL for a flat window."""
    return per_axis(_time_features(spark, data_dir), ("skew", "kurtosis"))


def zero_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sign changes between neighbouring members per window and axis."""
    out = per_axis(_time_features(spark, data_dir), ("zcr",))
    return out.withColumn("zcr", F.col("zcr").cast("long"))


def energy_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squares and root mean square per window and axis."""
    return per_axis(_time_features(spark, data_dir), ("energy", "rms"))


def cross_axis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total magnitude and pairwise Pearson correlations per window."""
    sig = cross_features(calibrated_window_signals(Inputs(spark, data_dir)))
    return sig.select(*KEYS, "vedba", "corr_xy", "corr_xz", "corr_yz")


def _spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectra(calibrated_window_signals(Inputs(spark, data_dir)))


def power_spectrum(spark: SparkSession, data_dir: str, size: int = WINDOW_ROWS, rate_hz: float = RATE_HZ) -> DataFrame:
    """Power of every discrete frequency ``k = 0 … N div 2`` per window and axis."""
    sp = _spectra(spark, data_dir)
    rows = [F.struct(F.lit(a).alias("axis"), F.col(f"_power_{a}").alias("p")) for a in AXES]
    long = sp.select(*KEYS, F.explode(F.array(*rows)).alias("_a")).select(*KEYS, "_a.axis", "_a.p")
    k = F.explode(F.sequence(F.lit(0), F.lit(size // 2))).alias("k")
    return long.select(*KEYS, "axis", "p", k).select(
        *KEYS, "axis", F.col("k").cast("long").alias("k"),
        (F.col("k") * F.lit(rate_hz / size)).alias("freq_hz"),
        F.get(F.col("p"), F.col("k")).alias("power"),
    )


def _spectral(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral_features(_spectra(spark, data_dir), WINDOW_ROWS, RATE_HZ)


def dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and power of the strongest non-constant spectral bin per window and axis."""
    return per_axis(_spectral(spark, data_dir), ("dominant_freq", "dominant_power"))


def spectral_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy (bits) of the normalised power spectrum per window and axis."""
    return per_axis(_spectral(spark, data_dir), ("spectral_entropy",))


def band_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power below 2 Hz, from 2 to 5 Hz, and from 5 Hz up, per window and axis."""
    return per_axis(_spectral(spark, data_dir), ("power_low", "power_mid", "power_high"))


METADATA_COLUMNS = ("recording_id", "window_id", "subject_id", "behavior", "label_purity", "timestamp")


def window_features(
    samples: DataFrame,
    subjects: DataFrame | None = None,
    size: int = WINDOW_ROWS,
    step: int = WINDOW_STEP,
    rate_hz: float = RATE_HZ,
    min_purity: float = MIN_PURITY,
    drop_unknown: bool = True,
) -> DataFrame:
    """The 64-feature table of labelled, pure windows with their metadata.

    ``samples`` holds ``recording_id, idx, ts, behavior`` and calibrated
    ``acc_*`` (``subject_id`` too, unless ``subjects`` maps recordings to
    subjects). Windows are numbered before the purity and label filter, so
    kept ids have holes.
    """
    feats = series_features(samples, size, step, rate_hz, min_purity, drop_unknown)
    if "subject_id" not in samples.columns and subjects is not None:
        feats = feats.join(subjects.select("recording_id", "subject_id"), "recording_id", "left")
    return feats.select(*METADATA_COLUMNS, *FEATURE_COLUMNS)


def feature_table(inputs: Inputs, **kwargs) -> DataFrame:
    """``window_features`` of the labelled, calibrated samples of one data folder."""
    return window_features(inputs.calibrated_labelled, inputs.subjects, **kwargs)


def feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table (Parquet) and return it as read back from storage.

    Without ``out_dir`` the table goes to a fresh folder below the session's
    shared checkpoint folder.
    """
    from tagflow.session import run_folder

    table = feature_table(Inputs(spark, data_dir))
    path = out_dir or run_folder(spark, "features")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL over DuckDB views of the raw tables.

_FEATURE_BASE = with_ctes(CALIBRATED_CTE, window_members_cte(50, 25, source="calibrated"), axis_values_cte())
_COMPLETE = "count(v) = count(*)"

BASIC_STATS_SQL = _FEATURE_BASE + f"""
SELECT recording_id, window_id, axis,
  CASE WHEN {_COMPLETE} THEN avg(v) END AS mean,
  CASE WHEN {_COMPLETE} THEN quantile_cont(v, 0.5) END AS median,
  CASE WHEN {_COMPLETE} THEN stddev_pop(v) END AS std,
  CASE WHEN {_COMPLETE} THEN min(v) END AS min,
  CASE WHEN {_COMPLETE} THEN max(v) END AS max,
  CASE WHEN {_COMPLETE} THEN max(v) - min(v) END AS range
FROM axis_values GROUP BY recording_id, window_id, axis"""

QUARTILES_SQL = _FEATURE_BASE + f"""
SELECT recording_id, window_id, axis,
  CASE WHEN {_COMPLETE} THEN quantile_cont(v, 0.25) END AS q25,
  CASE WHEN {_COMPLETE} THEN quantile_cont(v, 0.75) END AS q75,
  CASE WHEN {_COMPLETE} THEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS iqr
FROM axis_values GROUP BY recording_id, window_id, axis"""

SHAPE_MOMENTS_SQL = _FEATURE_BASE + f"""
, centred AS (SELECT *, v - avg(v) OVER (PARTITION BY recording_id, window_id, axis) AS d FROM axis_values)
SELECT recording_id, window_id, axis,
  CASE WHEN {_COMPLETE} AND max(v) > min(v) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skew,
  CASE WHEN {_COMPLETE} AND max(v) > min(v) THEN avg(d * d * d * d) / pow(avg(d * d), 2) - 3 END AS kurtosis
FROM centred GROUP BY recording_id, window_id, axis"""

ZERO_CROSSINGS_SQL = _FEATURE_BASE + f"""
, flagged AS (
  SELECT *, CASE WHEN sign(v) <> sign(lag(v) OVER (PARTITION BY recording_id, window_id, axis ORDER BY j)) THEN 1 ELSE 0 END AS c
  FROM axis_values)
SELECT recording_id, window_id, axis, CASE WHEN {_COMPLETE} THEN CAST(sum(c) AS BIGINT) END AS zcr
FROM flagged GROUP BY recording_id, window_id, axis"""

ENERGY_RMS_SQL = _FEATURE_BASE + f"""
SELECT recording_id, window_id, axis,
  CASE WHEN {_COMPLETE} THEN sum(v * v) END AS energy,
  CASE WHEN {_COMPLETE} THEN sqrt(sum(v * v) / count(*)) END AS rms
FROM axis_values GROUP BY recording_id, window_id, axis"""

CROSS_AXIS_FEATURES_SQL = with_ctes(CALIBRATED_CTE, window_members_cte(50, 25, source="calibrated")) + """
, w AS (
  SELECT recording_id, window_id, count(*) AS n,
    count(acc_x) AS cx, count(acc_y) AS cy, count(acc_z) AS cz,
    max(acc_x) > min(acc_x) AS vx, max(acc_y) > min(acc_y) AS vy, max(acc_z) > min(acc_z) AS vz,
    avg(sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z)) AS mag,
    count(sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z)) AS cm,
    covar_pop(acc_x, acc_y) / (stddev_pop(acc_x) * stddev_pop(acc_y)) AS rxy,
    covar_pop(acc_x, acc_z) / (stddev_pop(acc_x) * stddev_pop(acc_z)) AS rxz,
    covar_pop(acc_y, acc_z) / (stddev_pop(acc_y) * stddev_pop(acc_z)) AS ryz
  FROM members GROUP BY recording_id, window_id)
SELECT recording_id, window_id,
  CASE WHEN cm = n THEN mag END AS vedba,
  CASE WHEN cx = n AND cy = n AND vx AND vy THEN rxy END AS corr_xy,
  CASE WHEN cx = n AND cz = n AND vx AND vz THEN rxz END AS corr_xz,
  CASE WHEN cy = n AND cz = n AND vy AND vz THEN ryz END AS corr_yz
FROM w"""

# Direct DFT: power_k = |sum_j v_j exp(-2 pi i j k / 50)|^2 for k = 0 .. 25.
_SPECTRUM_CTE = """
, ks AS (SELECT unnest(range(0, 26)) AS k),
dft AS (
  SELECT recording_id, window_id, axis, k,
    sum(v * cos(2 * pi() * j * k / 50)) AS re, sum(v * sin(2 * pi() * j * k / 50)) AS im,
    count(v) AS cv, count(*) AS cn, max(v) > min(v) AS varies
  FROM axis_values CROSS JOIN ks GROUP BY recording_id, window_id, axis, k),
spectrum AS (
  SELECT recording_id, window_id, axis, k, k * 1.0 AS freq_hz, varies,
         CASE WHEN cv = cn THEN re * re + im * im END AS power FROM dft)"""

POWER_SPECTRUM_SQL = _FEATURE_BASE + _SPECTRUM_CTE + """
SELECT recording_id, window_id, axis, CAST(k AS BIGINT) AS k, freq_hz, power FROM spectrum"""

DOMINANT_FREQUENCY_SQL = _FEATURE_BASE + _SPECTRUM_CTE + """
, top AS (
  SELECT recording_id, window_id, axis, bool_or(varies) AS varies, count(power) AS cp,
         max(power) FILTER (WHERE k >= 1) AS pmax FROM spectrum GROUP BY ALL),
pick AS (
  SELECT s.recording_id, s.window_id, s.axis, min(s.k) AS k
  FROM spectrum s JOIN top t USING (recording_id, window_id, axis) WHERE s.k >= 1 AND s.power = t.pmax GROUP BY ALL)
SELECT t.recording_id, t.window_id, t.axis,
  CASE WHEN t.cp = 0 THEN NULL WHEN NOT t.varies THEN 1.0 ELSE p.k * 1.0 END AS dominant_freq,
  CASE WHEN t.cp = 0 THEN NULL WHEN NOT t.varies THEN 0.0 ELSE t.pmax END AS dominant_power
FROM top t LEFT JOIN pick p USING (recording_id, window_id, axis)"""

SPECTRAL_ENTROPY_SQL = _FEATURE_BASE + _SPECTRUM_CTE + """
, tot AS (SELECT recording_id, window_id, axis, sum(power) AS total, count(power) AS cp FROM spectrum GROUP BY ALL)
SELECT t.recording_id, t.window_id, t.axis,
  CASE WHEN t.cp = 0 THEN NULL WHEN t.total = 0 THEN 0.0
       ELSE -sum(CASE WHEN s.power > 0 THEN (s.power / t.total) * log2(s.power / t.total) ELSE 0 END) END AS spectral_entropy
FROM tot t JOIN spectrum s USING (recording_id, window_id, axis) GROUP BY t.recording_id, t.window_id, t.axis, t.cp, t.total"""

BAND_POWER_SQL = _FEATURE_BASE + _SPECTRUM_CTE + """
SELECT recording_id, window_id, axis,
  sum(power) FILTER (WHERE freq_hz < 2) AS power_low,
  sum(power) FILTER (WHERE freq_hz >= 2 AND freq_hz < 5) AS power_mid,
  sum(power) FILTER (WHERE freq_hz >= 5) AS power_high
FROM spectrum GROUP BY recording_id, window_id, axis"""
