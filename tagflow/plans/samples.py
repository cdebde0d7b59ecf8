"""Jobs over the typed, labelled sample table.

Every function takes a session and the folder holding the raw tables and
returns a lazy DataFrame. Reference SQL constants beside them state the
same results over DuckDB views of the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import UNKNOWN, norm3, pitch_deg, roll_deg, rotate
from tagflow.operators.labels import label_samples
from tagflow.operators.series import edge_padded_mean, join_per_series, moving_mean, moving_mean_by_width, number_rows, with_previous
from tagflow.operators.signal import (
    activity_blocks,
    detrend,
    gaps,
    orient,
    remove_outliers,
    resample_bins,
    sample_rates,
    static_width,
    zscore,
)
from tagflow.plans.inputs import Inputs
from tagflow.plans.sql import LABELLED_CTE, SAMPLES_CTE, SUBJECTS_CTE, with_ctes
from tagflow.session import run_folder
from tagflow.sources.samples import parse_samples, rejected_samples, sample_table

RAW_AXES = ("acc_x", "acc_y", "acc_z")
STATIC_AXES = ("static_x", "static_y", "static_z")


def ingest_raw_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed, ordered sample table with external recording ids, and return it as stored.

    The table goes to ``samples`` below the output folder, and rows with an
    unparseable time or an unregistered recording go to ``rejected``.
    """
    out = out_dir or run_folder(spark, "ingest")
    inputs = Inputs(spark, data_dir)
    rejected_samples(inputs.tables.acc_samples, inputs.tables.recordings).write.mode("overwrite").parquet(f"{out}/rejected")
    sample_table(inputs.samples).write.mode("overwrite").parquet(f"{out}/samples")
    return spark.read.parquet(f"{out}/samples")


INGEST_RAW_SAMPLES_SQL = with_ctes(SAMPLES_CTE) + """
SELECT sample_id, recording_id, external_id, ts, idx, acc_x, acc_y, acc_z FROM samples"""


def rejected_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that ingest sets aside: unparseable time, or an unregistered recording."""
    t = Inputs(spark, data_dir).tables
    return rejected_samples(t.acc_samples, t.recordings)


REJECTED_SAMPLES_SQL = """
SELECT a.sample_id, a.recording_id, a.datetime,
       CASE WHEN try_strptime(a.datetime, '%Y-%m-%d %H:%M:%S.%g') IS NULL THEN 'bad_time' ELSE 'unknown_recording' END AS reason
FROM acc_samples a LEFT JOIN recordings r ON a.recording_id = r.id
WHERE try_strptime(a.datetime, '%Y-%m-%d %H:%M:%S.%g') IS NULL OR r.id IS NULL"""


def recording_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording with samples: sample count and first and last sample time."""
    t = Inputs(spark, data_dir).tables
    s = parse_samples(t.acc_samples).filter(F.col("ts").isNotNull())
    return s.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("ts").alias("start_time"), F.max("ts").alias("end_time")
    )


RECORDING_SUMMARY_SQL = """
SELECT recording_id, count(*) AS n_samples, min(ts) AS start_time, max(ts) AS end_time
FROM (SELECT recording_id, try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%g') AS ts FROM acc_samples)
WHERE ts IS NOT NULL GROUP BY recording_id"""


def list_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered recordings that have samples, ranked by external id in byte order."""
    t = Inputs(spark, data_dir).tables
    used = t.acc_samples.select(F.col("recording_id").alias("id")).distinct()
    recs = t.recordings.join(used, "id", "left_semi").select(F.col("recording_id").alias("external_id"))
    prefix = F.substring(F.col("external_id").cast("binary"), 1, 12)
    return number_rows(recs, [], prefix, ["external_id"], out="rank").select("external_id", "rank")


LIST_RECORDINGS_SQL = """
SELECT recording_id AS external_id, CAST(row_number() OVER (ORDER BY recording_id) - 1 AS BIGINT) AS rank
FROM recordings WHERE id IN (SELECT recording_id FROM acc_samples)"""


def _labelled_timed(inputs: Inputs) -> DataFrame:
    """Every sample with a parseable time (registered or not), labelled."""
    s = parse_samples(inputs.tables.acc_samples).filter(F.col("ts").isNotNull())
    return label_samples(s, inputs.intervals)


def behavior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of samples per observed behaviour label, 'unknown' included."""
    lab = _labelled_timed(Inputs(spark, data_dir))
    counts = lab.groupBy("behavior").agg(F.count(F.lit(1)).alias("n_samples"))
    # One row per label: the share's denominator is a sum over that small table.
    total = F.sum("n_samples").over(Window.partitionBy())
    return counts.select("behavior", "n_samples", (F.col("n_samples") / total).alias("share"))


BEHAVIOR_DISTRIBUTION_SQL = with_ctes(LABELLED_CTE) + """
, allsamp AS (
  SELECT p.sample_id, p.recording_id, p.ts FROM parsed p WHERE p.ts IS NOT NULL),
lab2 AS (
  SELECT a.sample_id, arg_max(o.behavior, o.obs_seq) AS behavior
  FROM allsamp a JOIN obs o ON o.recording_id = a.recording_id AND a.ts BETWEEN o.start_time AND o.end_time
  GROUP BY a.sample_id),
lab_all AS (SELECT coalesce(l.behavior, 'unknown') AS behavior FROM allsamp a LEFT JOIN lab2 l USING (sample_id))
SELECT behavior, count(*) AS n_samples, count(*) / (SELECT count(*) FROM lab_all) AS share FROM lab_all GROUP BY behavior"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: samples, recordings, subjects, labelled share and time range."""
    inputs = Inputs(spark, data_dir)
    lab = _labelled_timed(inputs)
    subj = inputs.subjects.select("recording_id", "subject_id")
    j = lab.join(subj, "recording_id", "left")
    out = j.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("recording_id").alias("n_recordings"),
        F.count_distinct("subject_id").alias("n_subjects"),
        F.avg(F.when(F.col("behavior") != UNKNOWN, 1.0).otherwise(0.0)).alias("labelled_share"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
    )
    hours = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(3_600_000_000.0)
    return out.withColumn("hours", hours)


DATASET_SUMMARY_SQL = with_ctes(LABELLED_CTE, SUBJECTS_CTE) + """
, allsamp AS (SELECT p.sample_id, p.recording_id, p.ts FROM parsed p WHERE p.ts IS NOT NULL),
lab2 AS (
  SELECT a.sample_id, arg_max(o.behavior, o.obs_seq) AS behavior
  FROM allsamp a JOIN obs o ON o.recording_id = a.recording_id AND a.ts BETWEEN o.start_time AND o.end_time
  GROUP BY a.sample_id),
j AS (
  SELECT a.*, coalesce(l.behavior, 'unknown') AS behavior, s.subject_id
  FROM allsamp a LEFT JOIN lab2 l USING (sample_id) LEFT JOIN subjects s ON s.recording_id = a.recording_id)
SELECT count(*) AS n_samples, count(DISTINCT recording_id) AS n_recordings, count(DISTINCT subject_id) AS n_subjects,
       avg(CASE WHEN behavior <> 'unknown' THEN 1.0 ELSE 0.0 END) AS labelled_share,
       min(ts) AS start_time, max(ts) AS end_time,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0 AS hours
FROM j"""


def sample_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording's sampling rate: 1 / median successive time difference."""
    return sample_rates(Inputs(spark, data_dir).all_samples)


SAMPLE_RATE_SQL = """
WITH p AS (
  SELECT recording_id, sample_id, try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%g') AS ts FROM acc_samples),
d AS (
  SELECT recording_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY recording_id ORDER BY ts, sample_id))) / 1e6 AS dt
  FROM p WHERE ts IS NOT NULL),
m AS (SELECT recording_id, median(dt) AS med FROM d GROUP BY recording_id)
SELECT recording_id, CASE WHEN med > 0 THEN 1.0 / med END AS rate_hz FROM m"""


def static_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 25-row moving mean of each raw axis per recording (posture)."""
    s = moving_mean(Inputs(spark, data_dir).samples, RAW_AXES, 25, STATIC_AXES)
    return s.select("recording_id", "idx", *STATIC_AXES)


def _centred_mean_sql(width_expr_before: str, width_expr_after: str, source: str = "samples") -> str:
    cols = ", ".join(
        f"avg(b.acc_{a}) AS static_{a}" for a in "xyz"
    )
    return f"""
SELECT a.recording_id, a.idx, {cols}
FROM {source} a JOIN {source} b ON a.recording_id = b.recording_id
  AND b.idx BETWEEN a.idx - {width_expr_before} AND a.idx + {width_expr_after}
GROUP BY a.recording_id, a.idx"""


STATIC_ACCELERATION_SQL = with_ctes(SAMPLES_CTE) + _centred_mean_sql("12", "12")


def _with_adaptive_static(inputs: Inputs, samples: DataFrame) -> DataFrame:
    """Add static acceleration whose width is each recording's rounded sampling rate (50 if unknown)."""
    last = inputs.samples.groupBy("recording_id").agg(F.max("idx").alias("_last_idx"))
    widths = sample_rates(inputs.samples).join(last, "recording_id").select("recording_id", "_last_idx", static_width(F.col("rate_hz")).alias("width"))
    return moving_mean_by_width(join_per_series(samples, widths, "_last_idx"), RAW_AXES, "width", STATIC_AXES)


def adaptive_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static acceleration with a width that follows each recording's sampling rate."""
    inputs = Inputs(spark, data_dir)
    return _with_adaptive_static(inputs, inputs.samples).select("recording_id", "idx", "width", *STATIC_AXES)


ADAPTIVE_STATIC_SQL = with_ctes(SAMPLES_CTE) + """
, d AS (
  SELECT recording_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY recording_id ORDER BY ts, sample_id))) / 1e6 AS dt
  FROM parsed WHERE ts IS NOT NULL),
m AS (SELECT recording_id, median(dt) AS med FROM d GROUP BY recording_id),
w AS (SELECT recording_id, greatest(1, coalesce(CAST(round_even(CASE WHEN med > 0 THEN 1.0 / med END, 0) AS BIGINT), 50)) AS width FROM m),
sw AS (SELECT s.*, w.width FROM samples s JOIN w USING (recording_id))
SELECT a.recording_id, a.idx, a.width,
       avg(b.acc_x) AS static_x, avg(b.acc_y) AS static_y, avg(b.acc_z) AS static_z
FROM sw a JOIN sw b ON a.recording_id = b.recording_id
  AND b.idx BETWEEN a.idx - a.width // 2 AND a.idx + (a.width - 1) // 2
GROUP BY a.recording_id, a.idx, a.width"""


def dynamic_parts(samples: DataFrame) -> DataFrame:
    """Add ``dynamic_*`` (total minus static) and ``vedba``, their norm."""
    d = samples.withColumns({f"dynamic_{a}": F.col(f"acc_{a}") - F.col(f"static_{a}") for a in "xyz"})
    return d.withColumn("vedba", norm3("dynamic_x", "dynamic_y", "dynamic_z"))


def dynamic_vedba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic acceleration per axis and VeDBA per sample (static width 25)."""
    s = moving_mean(Inputs(spark, data_dir).samples, RAW_AXES, 25, STATIC_AXES)
    return dynamic_parts(s).select("recording_id", "idx", "dynamic_x", "dynamic_y", "dynamic_z", "vedba")


DYNAMIC_VEDBA_SQL = with_ctes(SAMPLES_CTE) + """
, st AS (""" + _centred_mean_sql("12", "12") + """)
SELECT s.recording_id, s.idx, s.acc_x - st.static_x AS dynamic_x, s.acc_y - st.static_y AS dynamic_y,
       s.acc_z - st.static_z AS dynamic_z,
       sqrt((s.acc_x - st.static_x)^2 + (s.acc_y - st.static_y)^2 + (s.acc_z - st.static_z)^2) AS vedba
FROM samples s JOIN st USING (recording_id, idx)"""

SCAN_EXTERNAL_ID = "A00-H001_AXY99999_1"
SCAN_START = "2024-04-06 00:10:00"
SCAN_END = "2024-04-06 01:10:00"


def scan_recording(spark: SparkSession, data_dir: str, external_id: str = SCAN_EXTERNAL_ID,
                   start: str = SCAN_START, end: str = SCAN_END) -> DataFrame:
    """One recording's samples within inclusive UTC time bounds, ranked by time."""
    inputs = Inputs(spark, data_dir)
    t = inputs.tables
    rec = t.recordings.filter(F.col("recording_id") == external_id).select(F.col("id").alias("recording_id"))
    raw = t.acc_samples.join(rec, "recording_id", "left_semi")
    s = parse_samples(raw).filter(F.col("ts").between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))))
    s = number_rows(s, ["recording_id"], F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)), ["ts", "sample_id"], out="pos")
    return s.select("sample_id", "pos", "ts", *RAW_AXES)


SCAN_RECORDING_SQL = with_ctes(SAMPLES_CTE) + f"""
SELECT sample_id, CAST(row_number() OVER (ORDER BY ts, sample_id) - 1 AS BIGINT) AS pos, ts, acc_x, acc_y, acc_z
FROM samples WHERE external_id = '{SCAN_EXTERNAL_ID}'
  AND ts BETWEEN TIMESTAMP '{SCAN_START}' AND TIMESTAMP '{SCAN_END}'"""


def limit_samples(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The earliest ``k`` samples of every recording."""
    s = Inputs(spark, data_dir).samples
    return s.filter(F.col("idx") < k).select("recording_id", "idx", "sample_id")


LIMIT_SAMPLES_SQL = with_ctes(SAMPLES_CTE) + "SELECT recording_id, idx, sample_id FROM samples WHERE idx < 1000"


def limit_recordings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Samples of the first ``k`` recordings by external id."""
    inputs = Inputs(spark, data_dir)
    first = list_recordings(spark, data_dir).filter(F.col("rank") < k).select("external_id")
    s = inputs.samples.join(first, "external_id", "left_semi")
    return s.select("external_id", "idx", "sample_id")


LIMIT_RECORDINGS_SQL = with_ctes(SAMPLES_CTE) + """
, ranked AS (SELECT recording_id AS external_id, row_number() OVER (ORDER BY recording_id) - 1 AS rank
             FROM recordings WHERE id IN (SELECT recording_id FROM acc_samples))
SELECT s.external_id, s.idx, s.sample_id FROM samples s JOIN ranked r USING (external_id) WHERE r.rank < 5"""


def trace_excerpt(spark: SparkSession, data_dir: str, behavior: str = "fly", k: int = 1000) -> DataFrame:
    """The first ``k`` samples of one behaviour in each recording, for display."""
    lab = Inputs(spark, data_dir).labelled.filter(F.col("behavior") == behavior)
    ranked = number_rows(lab, ["recording_id"], F.floor(F.col("idx") / F.lit(1 << 16)), ["idx"], out="pos")
    return ranked.filter(F.col("pos") < k).select("recording_id", "idx", "pos", *RAW_AXES)


TRACE_EXCERPT_SQL = with_ctes(LABELLED_CTE) + """
, f AS (SELECT *, CAST(row_number() OVER (PARTITION BY recording_id ORDER BY idx) - 1 AS BIGINT) AS pos
        FROM labelled WHERE behavior = 'fly')
SELECT recording_id, idx, pos, acc_x, acc_y, acc_z FROM f WHERE pos < 1000"""


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that some observation labels."""
    lab = Inputs(spark, data_dir).labelled
    return lab.filter(F.col("behavior") != UNKNOWN).select("recording_id", "idx", "behavior")


DROP_UNLABELLED_SQL = with_ctes(LABELLED_CTE) + "SELECT recording_id, idx, behavior FROM labelled WHERE behavior <> 'unknown'"

CHOSEN_BEHAVIORS = ("fly", "run", "display")


def filter_behaviors(spark: SparkSession, data_dir: str, behaviors=CHOSEN_BEHAVIORS) -> DataFrame:
    """Samples labelled with one of the chosen behaviours."""
    lab = Inputs(spark, data_dir).labelled
    return lab.filter(F.col("behavior").isin(*behaviors)).select("recording_id", "idx", "behavior")


FILTER_BEHAVIORS_SQL = with_ctes(LABELLED_CTE) + """
SELECT recording_id, idx, behavior FROM labelled WHERE behavior IN ('fly', 'run', 'display')"""


def pitch_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body pitch and roll in degrees for every sample."""
    s = Inputs(spark, data_dir).samples
    return s.select("recording_id", "idx", pitch_deg(*RAW_AXES).alias("pitch"), roll_deg(*RAW_AXES).alias("roll"))


PITCH_ROLL_SQL = with_ctes(SAMPLES_CTE) + """
SELECT recording_id, idx, degrees(atan2(acc_x, sqrt(acc_y^2 + acc_z^2))) AS pitch,
       degrees(atan2(acc_y, sqrt(acc_x^2 + acc_z^2))) AS roll FROM samples"""

# 90 degrees about z: x' = -y, y' = x, z' = z.
ROTATION_90_Z = ((0.0, -1.0, 0.0), (1.0, 0.0, 0.0), (0.0, 0.0, 1.0))


def rotate_axes(spark: SparkSession, data_dir: str, matrix=ROTATION_90_Z) -> DataFrame:
    """Apply a fixed rotation matrix to every sample's acceleration vector."""
    s = Inputs(spark, data_dir).samples
    x, y, z = rotate(matrix, *RAW_AXES)
    return s.select("recording_id", "idx", x.alias("acc_x"), y.alias("acc_y"), z.alias("acc_z"))


ROTATE_AXES_SQL = with_ctes(SAMPLES_CTE) + "SELECT recording_id, idx, -acc_y AS acc_x, acc_x AS acc_y, acc_z FROM samples"


def moving_average(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Each axis smoothed by a centred moving mean that replaces it."""
    s = moving_mean(Inputs(spark, data_dir).samples, RAW_AXES, width)
    return s.select("recording_id", "idx", *RAW_AXES)


MOVING_AVERAGE_SQL = with_ctes(SAMPLES_CTE) + """
SELECT a.recording_id, a.idx, avg(b.acc_x) AS acc_x, avg(b.acc_y) AS acc_y, avg(b.acc_z) AS acc_z
FROM samples a JOIN samples b ON a.recording_id = b.recording_id AND b.idx BETWEEN a.idx - 2 AND a.idx + 2
GROUP BY a.recording_id, a.idx"""


def smooth_edge_padded(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Box filter of each axis that repeats the end values past the series ends."""
    s = edge_padded_mean(Inputs(spark, data_dir).samples, RAW_AXES, width, "n_rec")
    return s.select("recording_id", "idx", *RAW_AXES)


SMOOTH_EDGE_PADDED_SQL = with_ctes(SAMPLES_CTE) + """
, offs AS (SELECT unnest(range(-2, 3)) AS d),
ext AS (
  SELECT a.recording_id, a.idx, o.d, least(greatest(a.idx + o.d, 0), a.n_rec - 1) AS src FROM samples a, offs o)
SELECT e.recording_id, e.idx,
       CASE WHEN count(b.acc_x) = 5 THEN sum(b.acc_x) / 5 END AS acc_x,
       CASE WHEN count(b.acc_y) = 5 THEN sum(b.acc_y) / 5 END AS acc_y,
       CASE WHEN count(b.acc_z) = 5 THEN sum(b.acc_z) / 5 END AS acc_z
FROM ext e JOIN samples b ON b.recording_id = e.recording_id AND b.idx = e.src
GROUP BY e.recording_id, e.idx"""


def difference(spark: SparkSession, data_dir: str, order: int = 1) -> DataFrame:
    """Lag difference of each axis per recording; rows lacking any difference are dropped."""
    s = with_previous(Inputs(spark, data_dir).samples, RAW_AXES, lag=order)
    d = s.select("recording_id", "idx", *[(F.col(c) - F.col(f"prev_{c}")).alias(f"diff_{c[-1]}") for c in RAW_AXES])
    return d.dropna(subset=["diff_x", "diff_y", "diff_z"])


DIFFERENCE_SQL = with_ctes(SAMPLES_CTE) + """
SELECT a.recording_id, a.idx, a.acc_x - b.acc_x AS diff_x, a.acc_y - b.acc_y AS diff_y, a.acc_z - b.acc_z AS diff_z
FROM samples a JOIN samples b ON a.recording_id = b.recording_id AND b.idx = a.idx - 1
WHERE a.acc_x - b.acc_x IS NOT NULL AND a.acc_y - b.acc_y IS NOT NULL AND a.acc_z - b.acc_z IS NOT NULL"""


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each axis within its recording (sample deviation)."""
    s = zscore(Inputs(spark, data_dir).samples, RAW_AXES, ("z_x", "z_y", "z_z"))
    return s.select("recording_id", "idx", "z_x", "z_y", "z_z")


NORMALIZE_SQL = with_ctes(SAMPLES_CTE) + """
, st AS (SELECT recording_id, avg(acc_x) mx, stddev_samp(acc_x) sx, avg(acc_y) my, stddev_samp(acc_y) sy,
                avg(acc_z) mz, stddev_samp(acc_z) sz FROM samples GROUP BY recording_id)
SELECT recording_id, idx,
       CASE WHEN sx > 0 THEN (acc_x - mx) / sx ELSE acc_x END AS z_x,
       CASE WHEN sy > 0 THEN (acc_y - my) / sy ELSE acc_y END AS z_y,
       CASE WHEN sz > 0 THEN (acc_z - mz) / sz ELSE acc_z END AS z_z
FROM samples JOIN st USING (recording_id)"""


def detrend_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each axis minus its recording's least-squares line against row position."""
    s = detrend(Inputs(spark, data_dir).samples, RAW_AXES)
    return s.select("recording_id", "idx", *RAW_AXES)


DETREND_SQL = with_ctes(SAMPLES_CTE) + """
, st AS (SELECT recording_id,
         regr_slope(acc_x, idx) bx, regr_intercept(acc_x, idx) ax, avg(acc_x) mx,
         regr_slope(acc_y, idx) by_, regr_intercept(acc_y, idx) ay, avg(acc_y) my,
         regr_slope(acc_z, idx) bz, regr_intercept(acc_z, idx) az, avg(acc_z) mz
         FROM samples GROUP BY recording_id)
SELECT recording_id, idx,
       CASE WHEN bx IS NULL THEN acc_x - mx ELSE acc_x - (ax + bx * idx) END AS acc_x,
       CASE WHEN by_ IS NULL THEN acc_y - my ELSE acc_y - (ay + by_ * idx) END AS acc_y,
       CASE WHEN bz IS NULL THEN acc_z - mz ELSE acc_z - (az + bz * idx) END AS acc_z
FROM samples JOIN st USING (recording_id)"""


def standardize_orientation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording rotated so that its mean acceleration points along +z."""
    return orient(Inputs(spark, data_dir).samples).select("recording_id", "idx", *RAW_AXES)


def orient_gravity(spark: SparkSession, data_dir: str, towards=("x", "y")) -> DataFrame:
    """Each recording rotated so that its mean acceleration points along a chosen body axis, once per axis."""
    return orient(Inputs(spark, data_dir).samples, towards).select("gravity_axis", "recording_id", "idx", *RAW_AXES)


def remove_outliers_job(spark: SparkSession, data_dir: str, n_std: float = 3.0) -> DataFrame:
    """Samples within three sample deviations of the mean, axis after axis, per recording."""
    s = remove_outliers(Inputs(spark, data_dir).samples, RAW_AXES, n_std)
    return s.select("recording_id", "idx", *RAW_AXES)


REMOVE_OUTLIERS_SQL = with_ctes(SAMPLES_CTE) + """
, s1 AS (SELECT s.* FROM samples s JOIN (SELECT recording_id, avg(acc_x) m, stddev_samp(acc_x) sd FROM samples GROUP BY 1) t
         USING (recording_id) WHERE s.acc_x BETWEEN t.m - 3 * t.sd AND t.m + 3 * t.sd),
s2 AS (SELECT s.* FROM s1 s JOIN (SELECT recording_id, avg(acc_y) m, stddev_samp(acc_y) sd FROM s1 GROUP BY 1) t
         USING (recording_id) WHERE s.acc_y BETWEEN t.m - 3 * t.sd AND t.m + 3 * t.sd),
s3 AS (SELECT s.* FROM s2 s JOIN (SELECT recording_id, avg(acc_z) m, stddev_samp(acc_z) sd FROM s2 GROUP BY 1) t
         USING (recording_id) WHERE s.acc_z BETWEEN t.m - 3 * t.sd AND t.m + 3 * t.sd)
SELECT recording_id, idx, acc_x, acc_y, acc_z FROM s3"""


def activity_index(spark: SparkSession, data_dir: str, seconds: float = 60.0, rate_hz: float = 25.0) -> DataFrame:
    """Mean, spread and peak of total magnitude per full one-minute block of rows."""
    return activity_blocks(Inputs(spark, data_dir).samples, int(seconds * rate_hz))


ACTIVITY_INDEX_SQL = with_ctes(SAMPLES_CTE) + """
SELECT recording_id, idx // 1500 AS window, (idx // 1500) * 1500 AS start_idx, (idx // 1500) * 1500 + 1500 AS end_idx,
       avg(sqrt(acc_x^2 + acc_y^2 + acc_z^2)) AS mean_mag, stddev_samp(sqrt(acc_x^2 + acc_y^2 + acc_z^2)) AS std_mag,
       max(sqrt(acc_x^2 + acc_y^2 + acc_z^2)) AS max_mag
FROM samples WHERE idx < (n_rec // 1500) * 1500 GROUP BY recording_id, idx // 1500"""


def detect_gaps(spark: SparkSession, data_dir: str, max_gap_seconds: float = 1.0) -> DataFrame:
    """Pauses where successive samples of a recording are more than a second apart."""
    return gaps(Inputs(spark, data_dir).samples, max_gap_seconds)


DETECT_GAPS_SQL = with_ctes(SAMPLES_CTE) + """
SELECT a.recording_id, b.ts AS gap_start, a.ts AS gap_end, (epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS gap_duration
FROM samples a JOIN samples b ON a.recording_id = b.recording_id AND b.idx = a.idx - 1
WHERE (epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 > 1.0"""


# Time a logger writes after a reset, before its clock is set again (UTC).
LOGGER_RESET_TIME = "2000-01-01 00:00:00"


def resample(spark: SparkSession, data_dir: str, rate_hz: float = 25.0) -> DataFrame:
    """Each recording on a regular grid of bin means, empty bins filled linearly.

    The logger-reset time is no real time: samples that carry it form one bin
    of their own, as one of them would stretch a recording's grid over decades.
    """
    s = Inputs(spark, data_dir).samples
    reset = F.to_timestamp(F.lit(LOGGER_RESET_TIME))
    unset = (s.filter(F.col("ts") == reset).groupBy("recording_id", F.col("ts").alias("bin_start"))
             .agg(*[F.avg(c).alias(c) for c in ("acc_x", "acc_y", "acc_z")]))
    return resample_bins(s.filter(F.col("ts") != reset), rate_hz).unionByName(unset)


def label_with_clock_offset(spark: SparkSession, data_dir: str, offset_seconds: float = 2.5) -> DataFrame:
    """Samples labelled after setting logger clocks right; ``offset_seconds`` is what they lag behind the video clock."""
    inputs = Inputs(spark, data_dir)
    labelled = label_samples(inputs.samples, inputs.intervals, offset_seconds=offset_seconds)
    corrected = F.timestamp_micros(F.unix_micros("ts") + round(offset_seconds * 1_000_000))
    return labelled.select("sample_id", "recording_id", corrected.alias("ts"), "behavior")


LABEL_WITH_CLOCK_OFFSET_SQL = with_ctes(LABELLED_CTE) + """
, shifted AS (SELECT sample_id, recording_id, ts + INTERVAL 2500 MILLISECOND AS ts FROM samples),
found AS (
  SELECT s.sample_id, arg_max(o.behavior, o.obs_seq) AS behavior
  FROM shifted s JOIN obs o ON o.recording_id = s.recording_id AND s.ts BETWEEN o.start_time AND o.end_time GROUP BY 1)
SELECT s.*, coalesce(f.behavior, 'unknown') AS behavior FROM shifted s LEFT JOIN found f USING (sample_id)"""


def split_by_subject(spark: SparkSession, data_dir: str, endings=("1", "7")) -> DataFrame:
    """Train/test split of samples by a list of test animals (ids ending in 1 or 7)."""
    inputs = Inputs(spark, data_dir)
    s = inputs.samples.join(inputs.subjects.select("recording_id", "subject_id"), "recording_id", "left")
    test = F.lit(False)
    for e in endings:
        test = test | F.col("subject_id").endswith(e)
    return s.select("recording_id", "idx", "subject_id", F.when(test, "test").otherwise("train").alias("split"))


SPLIT_BY_SUBJECT_SQL = with_ctes(SAMPLES_CTE, SUBJECTS_CTE) + """
SELECT s.recording_id, s.idx, j.subject_id,
       CASE WHEN j.subject_id LIKE '%1' OR j.subject_id LIKE '%7' THEN 'test' ELSE 'train' END AS split
FROM samples s JOIN subjects j USING (recording_id)"""
