"""Reports on downloads and on what animals did, per recording or per animal and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import UNKNOWN, micros
from tagflow.operators.labels import label_samples
from tagflow.operators.series import DEFAULT_CHUNK_ROWS, over_series
from tagflow.operators.signal import sample_rates
from tagflow.plans.calibration import CALIBRATION_JOB_SQL, calibrated_samples
from tagflow.plans.inputs import Inputs
from tagflow.plans.samples import LOGGER_RESET_TIME
from tagflow.plans.sql import LABELLED_CTE, SUBJECTS_CTE, with_ctes
from tagflow.sources.samples import ingest_samples, parse_samples

# Rate in Hz that a recording counts with if its time steps give none.
USUAL_RATE_HZ = 50.0


def _late_rows(timed: DataFrame) -> DataFrame:
    """(recording_id, n_late): rows written after a row with a later time.

    The latest time so far is taken in two levels, first over ranges of
    ``sample_id`` and then within them, so no task orders a whole recording.
    """
    part = F.floor(F.col("sample_id") / F.lit(DEFAULT_CHUNK_ROWS)).alias("_part")
    rows = timed.select("recording_id", "sample_id", "ts", part)
    before = Window.partitionBy("recording_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("recording_id", "_part").agg(F.max("ts").alias("_last")).select(
        "recording_id", "_part", F.max("_last").over(before).alias("_earlier"))
    within = Window.partitionBy("recording_id", "_part").orderBy("sample_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_seen", F.max("ts").over(within)).join(earlier, ["recording_id", "_part"])
    return seen.where(F.greatest("_seen", "_earlier") > F.col("ts")).groupBy("recording_id").agg(F.count("*").alias("n_late"))


def download_report(spark: SparkSession, data_dir: str, max_gap_seconds: float = 1.0) -> DataFrame:
    """How sound each registered recording's download is.

    Counts rows with missing axes, with an unusable time and with the time of
    a logger reset. Of all others it counts repeated rows, rows written late
    and pauses, and gives the share that an observation labels.
    """
    inputs = Inputs(spark, data_dir)
    t = inputs.tables
    reset = F.to_timestamp(F.lit(LOGGER_RESET_TIME))
    raw = parse_samples(t.acc_samples)
    no_axis = F.col("acc_x").isNull() | F.col("acc_y").isNull() | F.col("acc_z").isNull()
    counts = raw.groupBy("recording_id").agg(
        F.count("*").alias("n_rows"), F.count_if(no_axis).alias("n_null_axis"),
        F.count_if(F.col("ts").isNull()).alias("n_bad_time"), F.count_if(F.coalesce(F.col("ts") == reset, F.lit(False))).alias("n_reset"))

    timed = ingest_samples(t.acc_samples.where(F.coalesce(F.trim("datetime") != f"{LOGGER_RESET_TIME}.000", F.lit(False))), t.recordings)
    copies = timed.groupBy("recording_id", "ts", "acc_x", "acc_y", "acc_z").agg((F.count("*") - 1).alias("_more"))
    repeated = copies.groupBy("recording_id").agg(F.sum("_more").alias("n_repeated"))
    steps = over_series(label_samples(timed, inputs.intervals), lambda spec: {"_previous": F.lag("ts").over(spec)}, before=1)
    pause = micros("ts") - micros("_previous") > F.lit(int(max_gap_seconds * 1_000_000))
    ordered = steps.groupBy("recording_id").agg(
        F.count_if(F.coalesce(pause, F.lit(False))).alias("n_gaps"), F.avg((F.col("behavior") != UNKNOWN).cast("double")).alias("observed_share"))

    out = t.recordings.select(F.col("id").alias("recording_id"), F.col("recording_id").alias("external_id"))
    for part in (counts, repeated, _late_rows(timed), ordered):
        out = out.join(part, "recording_id", "left")
    numbers = ["n_rows", "n_null_axis", "n_bad_time", "n_reset", "n_repeated", "n_late", "n_gaps"]
    return out.select("recording_id", "external_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], "observed_share")


DOWNLOAD_REPORT_SQL = with_ctes(LABELLED_CTE) + f"""
, timed AS (SELECT * FROM labelled WHERE ts <> TIMESTAMP '{LOGGER_RESET_TIME}'),
raw AS (
  SELECT recording_id, count(*) AS n_rows, count(*) FILTER (WHERE acc_x IS NULL OR acc_y IS NULL OR acc_z IS NULL) AS n_null_axis,
         count(*) FILTER (WHERE ts IS NULL) AS n_bad_time, count(*) FILTER (WHERE ts = TIMESTAMP '{LOGGER_RESET_TIME}') AS n_reset
  FROM parsed GROUP BY 1),
rep AS (
  SELECT recording_id, sum(n - 1) AS n_repeated
  FROM (SELECT recording_id, count(*) AS n FROM timed GROUP BY recording_id, ts, acc_x, acc_y, acc_z) GROUP BY 1),
steps AS (
  SELECT *, lag(ts) OVER (PARTITION BY recording_id ORDER BY ts, sample_id) AS previous,
         max(ts) OVER (PARTITION BY recording_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM timed),
own AS (
  SELECT recording_id, count(*) FILTER (WHERE latest > ts) AS n_late,
         count(*) FILTER (WHERE epoch_us(ts) - epoch_us(previous) > 1000000) AS n_gaps,
         avg(CASE WHEN behavior <> 'unknown' THEN 1.0 ELSE 0.0 END) AS observed_share
  FROM steps GROUP BY 1)
SELECT r.id AS recording_id, r.recording_id AS external_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_null_axis, 0) AS n_null_axis,
       coalesce(n_bad_time, 0) AS n_bad_time, coalesce(n_reset, 0) AS n_reset, CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated,
       coalesce(n_late, 0) AS n_late, coalesce(n_gaps, 0) AS n_gaps, observed_share
FROM recordings r LEFT JOIN raw ON raw.recording_id = r.id LEFT JOIN rep ON rep.recording_id = r.id LEFT JOIN own ON own.recording_id = r.id"""


def _per_sample_seconds(samples: DataFrame) -> DataFrame:
    """(recording_id, seconds): the time that one sample of a recording stands for."""
    return sample_rates(samples).select("recording_id", (1 / F.coalesce("rate_hz", F.lit(USUAL_RATE_HZ))).alias("_each"))


def _day(ts: str) -> Column:
    return F.to_date(ts).alias("day")


def activity_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its observed time that each animal spends in each behaviour per day.

    Samples of one recording with the same time count once, and each stands
    for as long as its recording's sampling rate says.
    """
    inputs = Inputs(spark, data_dir)
    seen = inputs.labelled.where(F.col("behavior") != UNKNOWN).select("recording_id", "ts", "behavior").distinct()
    counts = seen.groupBy("recording_id", _day("ts"), "behavior").agg(F.count("*").alias("_n"))
    timed = counts.join(_per_sample_seconds(inputs.samples), "recording_id").join(inputs.subjects.select("recording_id", "subject_id"), "recording_id")
    budget = timed.groupBy("subject_id", "day", "behavior").agg(F.sum(F.col("_n") * F.col("_each")).alias("seconds"))
    return budget.withColumn("share", F.col("seconds") / F.sum("seconds").over(Window.partitionBy("subject_id", "day")))


_RATES_CTE = """
steps AS (
  SELECT recording_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY recording_id ORDER BY ts, sample_id))) / 1e6 AS dt
  FROM parsed WHERE ts IS NOT NULL),
rates AS (SELECT recording_id, CASE WHEN median(dt) > 0 THEN median(dt) ELSE 1 / 50.0 END AS each FROM steps GROUP BY 1)"""

ACTIVITY_BUDGET_SQL = with_ctes(LABELLED_CTE, SUBJECTS_CTE, _RATES_CTE) + """
, once AS (SELECT DISTINCT recording_id, ts, behavior FROM labelled WHERE behavior <> 'unknown'),
budget AS (
  SELECT subject_id, CAST(ts AS DATE) AS day, behavior, sum(each) AS seconds
  FROM once JOIN rates USING (recording_id) JOIN subjects USING (recording_id) GROUP BY ALL)
SELECT *, seconds / sum(seconds) OVER (PARTITION BY subject_id, day) AS share FROM budget"""


def daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dynamic body acceleration of every animal and day, beside its sex and its mass at that time.

    Repeated times count once and reset times not at all. Sex and mass are the
    latest known ones from ringing records before the end of the day.
    """
    inputs = Inputs(spark, data_dir)
    reset = F.to_timestamp(F.lit(LOGGER_RESET_TIME))
    active = calibrated_samples(inputs).select("recording_id", "subject_id", "idx", "ts", "vedba")
    first = over_series(active, lambda spec: {"_previous": F.lag("ts").over(spec)}, before=1)
    first = first.where((F.col("ts") != reset) & ~F.col("ts").eqNullSafe(F.col("_previous")) & F.col("vedba").isNotNull())
    sums = first.groupBy("recording_id", "subject_id", _day("ts")).agg(F.count("*").alias("_n"), F.sum("vedba").alias("_sum"))
    seconds = F.sum(F.col("_n") * F.col("_each"))
    days = sums.join(_per_sample_seconds(inputs.samples), "recording_id").groupBy("subject_id", "day").agg(
        seconds.alias("seconds"), (F.sum(F.col("_sum") * F.col("_each")) / seconds).alias("mean_vedba"))

    a = inputs.tables.animals.select(F.col("animal_id").alias("subject_id"), F.upper(F.trim("sex")).alias("sex"), "mass_g", "captured_at", "entry_id")
    caught = days.select("subject_id", "day").join(a, "subject_id").where(F.col("captured_at") < F.date_add("day", 1).cast("timestamp"))
    latest = {c: F.max(F.when(F.col(c).isNotNull(), F.struct("captured_at", "entry_id", c)))[c].alias(c) for c in ("sex", "mass_g")}
    known = caught.groupBy("subject_id", "day").agg(*latest.values())
    return days.join(known, ["subject_id", "day"], "left").select("subject_id", "day", "seconds", "mean_vedba", "sex", "mass_g")


DAILY_ACTIVITY_REPORT_SQL = with_ctes("job AS (" + CALIBRATION_JOB_SQL + ")", """
parsed AS (SELECT sample_id, recording_id, try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%g') AS ts FROM acc_samples)""", _RATES_CTE) + f"""
, once AS (
  SELECT * FROM job WHERE ts <> TIMESTAMP '{LOGGER_RESET_TIME}' QUALIFY row_number() OVER (PARTITION BY recording_id, ts ORDER BY idx) = 1),
days AS (
  SELECT subject_id, CAST(ts AS DATE) AS day, sum(each) AS seconds, sum(vedba * each) / sum(each) AS mean_vedba
  FROM once JOIN rates USING (recording_id) WHERE vedba IS NOT NULL GROUP BY ALL),
caught AS (
  SELECT d.subject_id, d.day, upper(trim(a.sex)) AS sex, a.mass_g, row(a.captured_at, a.entry_id) AS place
  FROM days d JOIN animals a ON a.animal_id = d.subject_id AND timezone('UTC', a.captured_at) < d.day + INTERVAL 1 DAY),
known AS (
  SELECT subject_id, day, arg_max(sex, place) FILTER (WHERE sex IS NOT NULL) AS sex, arg_max(mass_g, place) FILTER (WHERE mass_g IS NOT NULL) AS mass_g
  FROM caught GROUP BY ALL)
SELECT d.*, k.sex, k.mass_g FROM days d LEFT JOIN known k USING (subject_id, day)"""
