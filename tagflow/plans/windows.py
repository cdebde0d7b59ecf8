"""Jobs that cut recordings into windows and describe them.

Sliding windows hold ``N`` rows every ``S`` rows; the defaults are one
second at 50 Hz with half overlap (N = 50, S = 25). Reference SQL beside
each job states its result over DuckDB views of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.expressions import UNKNOWN
from tagflow.operators.labels import interval_overlaps
from tagflow.operators.series import moving_mean
from tagflow.operators.windows import (
    event_window_members,
    fixed_count_windows,
    label_runs,
    sliding_window_members,
    tumbling_window_members,
    window_labels,
)
from tagflow.plans.inputs import Inputs
from tagflow.plans.samples import RAW_AXES, STATIC_AXES, dynamic_parts
from tagflow.plans.sql import LABELLED_CTE, SAMPLES_CTE, SUBJECTS_CTE, window_members_cte, with_ctes

WINDOW_ROWS = 50
WINDOW_STEP = 25
RATE_HZ = 50.0


def sliding_windows(spark: SparkSession, data_dir: str, size: int = WINDOW_ROWS, step: int = WINDOW_STEP) -> DataFrame:
    """Membership of samples in overlapping full windows per recording."""
    m = sliding_window_members(Inputs(spark, data_dir).samples, size, step)
    return m.select("recording_id", "window_id", "idx", "window_start_idx", "window_end_idx")


SLIDING_WINDOWS_SQL = with_ctes(SAMPLES_CTE, window_members_cte(50, 25)) + """
SELECT recording_id, window_id, idx, window_start_idx, window_end_idx FROM members"""


def tumbling_windows(spark: SparkSession, data_dir: str, size: int = WINDOW_ROWS) -> DataFrame:
    """Consecutive blocks of rows per recording; the partial tail is dropped."""
    m = tumbling_window_members(Inputs(spark, data_dir).samples, size)
    return m.select("recording_id", "idx", "window_id")


TUMBLING_WINDOWS_SQL = with_ctes(SAMPLES_CTE) + """
SELECT recording_id, idx, idx // 50 AS window_id FROM samples WHERE idx < (n_rec // 50) * 50"""


def event_windows(spark: SparkSession, data_dir: str, event: str = "fight", before: int = 2, after: int = 2) -> DataFrame:
    """Rows around every sample labelled with the event behaviour."""
    events = Inputs(spark, data_dir).labelled.filter(F.col("behavior") == event)
    return event_window_members(events, before, after)


EVENT_WINDOWS_SQL = with_ctes(LABELLED_CTE) + """
SELECT e.recording_id, e.idx AS event_idx, s.idx
FROM labelled e JOIN samples s ON s.recording_id = e.recording_id AND s.idx BETWEEN e.idx - 2 AND e.idx + 2
WHERE e.behavior = 'fight'"""


def behavior_bouts(spark: SparkSession, data_dir: str, min_seconds: float = 1.0, rate_hz: float = RATE_HZ) -> DataFrame:
    """Runs of one behaviour label per recording lasting at least ``min_seconds``."""
    return label_runs(Inputs(spark, data_dir).labelled, "behavior", int(min_seconds * rate_hz))


BEHAVIOR_BOUTS_SQL = with_ctes(LABELLED_CTE) + """
, f AS (SELECT *, CASE WHEN lag(behavior) OVER (PARTITION BY recording_id ORDER BY idx) IS DISTINCT FROM behavior
                       THEN 1 ELSE 0 END AS st FROM labelled),
r AS (SELECT *, sum(st) OVER (PARTITION BY recording_id ORDER BY idx) AS run FROM f),
b AS (SELECT recording_id, run, min(behavior) AS behavior, min(idx) AS segment_start, max(idx) + 1 AS segment_end,
             count(*) AS n_rows FROM r GROUP BY recording_id, run HAVING count(*) >= 50)
SELECT recording_id, CAST(row_number() OVER (PARTITION BY recording_id ORDER BY segment_start) - 1 AS BIGINT) AS segment_id,
       behavior, segment_start, segment_end, n_rows FROM b"""


def fixed_count(spark: SparkSession, data_dir: str, size: int = WINDOW_ROWS, count: int = 10) -> DataFrame:
    """Up to ``count`` full windows spread evenly over each recording."""
    inputs = Inputs(spark, data_dir)
    return fixed_count_windows(inputs.recording_lengths(), size, count)


FIXED_COUNT_WINDOWS_SQL = with_ctes(SAMPLES_CTE) + """
, n AS (SELECT DISTINCT recording_id, n_rec, greatest(1, (n_rec - 50 + 1) // 10) AS step FROM samples WHERE n_rec >= 50),
w AS (SELECT recording_id, n_rec, step, unnest(range(0, 10)) AS window_id FROM n)
SELECT recording_id, window_id, window_id * step AS start_idx, window_id * step + 50 AS end_idx
FROM w WHERE window_id * step + 50 <= n_rec"""


def _labelled_windows(inputs: Inputs, size: int = WINDOW_ROWS, step: int = WINDOW_STEP) -> DataFrame:
    members = sliding_window_members(inputs.labelled, size, step)
    return window_labels(
        members,
        extra=[F.min_by("ts", "idx").alias("start_time"), F.max_by("ts", "idx").alias("end_time")],
    )


def window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sliding window's label by majority, first, last and centre sample."""
    w = _labelled_windows(Inputs(spark, data_dir))
    return w.select("recording_id", "window_id", "majority", "start_label", "end_label", "center_label")


WINDOW_LABELS_CTE = window_members_cte(50, 25, source="labelled") + """,
wl AS (
  SELECT recording_id, window_id, count(*) AS size, mode(behavior ORDER BY behavior) AS majority0,
         arg_min(behavior, idx) AS start_label, arg_max(behavior, idx) AS end_label,
         max(CASE WHEN idx - window_start_idx = 25 THEN behavior END) AS center_label,
         count(DISTINCT behavior) AS n_labels, arg_min(ts, idx) AS start_time, arg_max(ts, idx) AS end_time
  FROM members GROUP BY recording_id, window_id),
wc AS (SELECT recording_id, window_id, behavior, count(*) AS c FROM members GROUP BY ALL),
wm AS (SELECT recording_id, window_id, arg_max(behavior, c * 1000000 - rank_b) AS majority, max(c) AS top
       FROM (SELECT *, dense_rank() OVER (PARTITION BY recording_id, window_id ORDER BY behavior) AS rank_b FROM wc)
       GROUP BY recording_id, window_id),
wlab AS (SELECT wl.*, wm.majority, wm.top FROM wl JOIN wm USING (recording_id, window_id))"""

WINDOW_LABEL_SQL = with_ctes(LABELLED_CTE, WINDOW_LABELS_CTE) + """
SELECT recording_id, window_id, majority, start_label, end_label, center_label FROM wlab"""


def window_statistics(spark: SparkSession, data_dir: str, rate_hz: float = RATE_HZ) -> DataFrame:
    """Size, duration, time span and label make-up of every sliding window."""
    w = _labelled_windows(Inputs(spark, data_dir))
    return w.select(
        "recording_id", "window_id", F.col("size").cast("long").alias("size"),
        (F.col("size") / F.lit(rate_hz)).alias("duration_sec"),
        "start_time", "end_time", "majority", F.col("n_labels").cast("long").alias("n_labels"),
    )


WINDOW_STATISTICS_SQL = with_ctes(LABELLED_CTE, WINDOW_LABELS_CTE) + """
SELECT recording_id, window_id, size, size / 50.0 AS duration_sec, start_time, end_time, majority, n_labels FROM wlab"""


def filter_pure_windows(spark: SparkSession, data_dir: str, min_purity: float = 0.8) -> DataFrame:
    """Sliding windows whose most common label covers at least ``min_purity`` of their rows."""
    w = _labelled_windows(Inputs(spark, data_dir))
    return w.filter(F.col("top_share") >= min_purity).select("recording_id", "window_id", F.col("top_share").alias("purity"))


FILTER_PURE_WINDOWS_SQL = with_ctes(LABELLED_CTE, WINDOW_LABELS_CTE) + """
SELECT recording_id, window_id, top / size AS purity FROM wlab WHERE top / size >= 0.8"""


def window_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity, majority behaviour, purity, subject and start time of each sliding window."""
    inputs = Inputs(spark, data_dir)
    w = _labelled_windows(inputs)
    subj = inputs.subjects.select("recording_id", "subject_id")
    return w.join(subj, "recording_id", "left").select(
        "recording_id", "window_id", F.col("majority").alias("behavior"), "label_purity", "subject_id",
        F.col("start_time").alias("timestamp"),
    )


WINDOW_METADATA_SQL = with_ctes(LABELLED_CTE, SUBJECTS_CTE, WINDOW_LABELS_CTE) + """
SELECT w.recording_id, w.window_id, w.majority AS behavior, w.top / w.size AS label_purity, s.subject_id,
       w.start_time AS timestamp
FROM wlab w LEFT JOIN subjects s USING (recording_id)"""


def windows_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding windows grouped by the animal that wore the recording."""
    inputs = Inputs(spark, data_dir)
    lengths = inputs.recording_lengths()
    per_rec = lengths.filter(F.col("n_rec") >= WINDOW_ROWS).select(
        "recording_id", (F.floor((F.col("n_rec") - WINDOW_ROWS) / WINDOW_STEP) + 1).cast("long").alias("_nw")
    )
    j = per_rec.join(inputs.subjects.select("recording_id", "subject_id"), "recording_id", "left")
    return j.groupBy("subject_id").agg(
        F.sum("_nw").cast("long").alias("n_windows"), F.count_distinct("recording_id").alias("n_recordings")
    )


WINDOWS_BY_SUBJECT_SQL = with_ctes(SAMPLES_CTE, SUBJECTS_CTE, window_members_cte(50, 25)) + """
SELECT s.subject_id, count(*) AS n_windows, count(DISTINCT w.recording_id) AS n_recordings
FROM members_ids w JOIN subjects s USING (recording_id) GROUP BY s.subject_id"""


def behavior_intensity(spark: SparkSession, data_dir: str, size: int = 25, step: int = 12, min_purity: float = 0.8) -> DataFrame:
    """Number of pure windows and their mean dynamic body acceleration per behaviour.

    Static acceleration is a centred 25-row mean; VeDBA is the norm of the
    dynamic part. Windows of 25 rows every 12 rows are kept when their
    majority label is known and covers at least 80% of their rows.
    """
    inputs = Inputs(spark, data_dir)
    s = dynamic_parts(moving_mean(inputs.labelled, RAW_AXES, 25, STATIC_AXES))
    members = sliding_window_members(s.select("recording_id", "idx", "n_rec", "behavior", "vedba"), size, step)
    w = window_labels(members, extra=[F.avg("vedba").alias("_wvedba")])
    pure = w.filter((F.col("majority") != UNKNOWN) & (F.col("top_share") >= min_purity))
    return pure.groupBy(F.col("majority").alias("behavior")).agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("_wvedba").alias("mean_vedba")
    )


BEHAVIOR_INTENSITY_SQL = with_ctes(LABELLED_CTE) + """
, st AS (
  SELECT a.recording_id, a.idx, a.n_rec, a.behavior,
         a.acc_x - avg(b.acc_x) AS dx, a.acc_y - avg(b.acc_y) AS dy, a.acc_z - avg(b.acc_z) AS dz
  FROM labelled a JOIN labelled b ON a.recording_id = b.recording_id AND b.idx BETWEEN a.idx - 12 AND a.idx + 12
  GROUP BY a.recording_id, a.idx, a.n_rec, a.behavior, a.acc_x, a.acc_y, a.acc_z),
v AS (SELECT recording_id, idx, n_rec, behavior, sqrt(dx^2 + dy^2 + dz^2) AS vedba FROM st),
""" + window_members_cte(25, 12, source="v").strip("\n") + """,
wc AS (SELECT recording_id, window_id, behavior, count(*) AS c FROM members GROUP BY ALL),
wm AS (SELECT recording_id, window_id, arg_max(behavior, c * 1000000 - rank_b) AS majority, max(c) AS top, sum(c) AS size
       FROM (SELECT *, dense_rank() OVER (PARTITION BY recording_id, window_id ORDER BY behavior) AS rank_b FROM wc)
       GROUP BY recording_id, window_id),
wv AS (SELECT recording_id, window_id, avg(vedba) AS wvedba FROM members GROUP BY ALL)
SELECT majority AS behavior, count(*) AS n_windows, avg(wvedba) AS mean_vedba
FROM wm JOIN wv USING (recording_id, window_id)
WHERE majority <> 'unknown' AND top >= 0.8 * size GROUP BY majority"""


def vote_predictions(spark: SparkSession, data_dir: str, bin_seconds: float = 10.0) -> DataFrame:
    """Majority label per right-closed ten-second bin of each recording's per-sample labels.

    Bin ``b`` holds times in ``(t0 + w·b, t0 + w·(b+1)]`` and bin 0 also holds
    ``t0``, the recording's first time. Times after the last whole bin edge
    before the last sample are left out.
    """
    lab = Inputs(spark, data_dir).labelled
    w_us = int(bin_seconds * 1_000_000)
    span = lab.groupBy("recording_id").agg(F.min(F.unix_micros("ts")).alias("_t0"), F.max(F.unix_micros("ts")).alias("_tl"))
    j = lab.join(span, "recording_id")
    rel = F.unix_micros("ts") - F.col("_t0")
    last_edge = F.floor((F.col("_tl") - F.col("_t0")) / F.lit(w_us)) * F.lit(w_us)
    b = F.greatest(F.ceil(rel / F.lit(w_us)) - 1, F.lit(0)).cast("long")
    kept = j.filter(rel <= last_edge).withColumn("bin", b)
    return kept.groupBy("recording_id", "bin").agg(F.mode("behavior", True).alias("label"), F.count(F.lit(1)).alias("n"))


VOTE_PREDICTIONS_SQL = with_ctes(LABELLED_CTE) + """
, sp AS (SELECT recording_id, min(epoch_us(ts)) AS t0, max(epoch_us(ts)) AS tl FROM labelled GROUP BY 1),
j AS (SELECT l.*, epoch_us(l.ts) - sp.t0 AS rel, ((sp.tl - sp.t0) // 10000000) * 10000000 AS last_edge
      FROM labelled l JOIN sp USING (recording_id)),
b AS (SELECT recording_id, greatest(CAST(ceil(rel / 10000000.0) AS BIGINT) - 1, 0) AS bin, behavior FROM j WHERE rel <= last_edge),
c AS (SELECT recording_id, bin, behavior, count(*) AS c FROM b GROUP BY ALL)
SELECT recording_id, bin, arg_max(behavior, c * 1000000 - rb) AS label, sum(c) AS n
FROM (SELECT *, dense_rank() OVER (PARTITION BY recording_id, bin ORDER BY behavior) AS rb FROM c)
GROUP BY recording_id, bin"""


def interval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds shared by every overlapping pair of usable observations of one recording."""
    obs = Inputs(spark, data_dir).tables.observations
    usable = obs.select(
        "obs_seq",
        F.trim("recording_id").alias("recording_id"),
        F.lit(None).cast("string").alias("behavior"),
        F.col("start_dt_real").alias("start_time"),
        F.col("stop_dt_real").alias("end_time"),
        (F.col("stop_dt_real").isNotNull() & (F.col("start_dt_real") <= F.col("stop_dt_real"))).alias("usable"),
    )
    return interval_overlaps(usable)


INTERVAL_OVERLAP_SQL = """
WITH u AS (SELECT obs_seq, trim(recording_id) AS rec, epoch_us(start_dt_real) AS s, epoch_us(stop_dt_real) AS e
           FROM observations WHERE stop_dt_real IS NOT NULL AND start_dt_real <= stop_dt_real)
SELECT a.obs_seq AS obs_seq_a, b.obs_seq AS obs_seq_b, (least(a.e, b.e) - greatest(a.s, b.s)) / 1e6 AS overlap_sec
FROM u a JOIN u b ON a.rec = b.rec AND a.obs_seq < b.obs_seq
WHERE least(a.e, b.e) > greatest(a.s, b.s)"""
