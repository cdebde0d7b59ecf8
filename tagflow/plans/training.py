"""Training-set preparation jobs over the windows the feature table keeps.

The feature table keeps sliding windows whose majority label is known and
covers at least 80% of their rows. Splits, balancing, label codes, class
weights and sequences need only those windows' identity, label and subject,
so they start from the cheap window metadata; scaling starts from the
per-window statistics. Seeded choices use seed 42 and ``md5(seed:key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import UNKNOWN
from tagflow.operators.features import FEATURE_COLUMNS
from tagflow.operators.sampling import (
    DEFAULT_SEED,
    balanced_weights,
    group_folds,
    group_holdout,
    oversample as draw_with_replacement,
    stratified_split as split_by_class,
    tail_fraction,
    undersample as draw_without_replacement,
)
from tagflow.operators.series import over_series
from tagflow.operators.windows import sliding_window_members
from tagflow.plans.features import BASIC_STATS_SQL, MIN_PURITY, basic_stats, feature_table
from tagflow.plans.inputs import Inputs
from tagflow.plans.sql import LABELLED_CTE, SUBJECTS_CTE, with_ctes
from tagflow.plans.windows import WINDOW_LABELS_CTE, _labelled_windows
from tagflow.session import run_folder

TEST_SIZE = 0.2
SEQUENCE_LENGTH = 10
VALIDATION_FRACTION = 0.2


def feature_windows(inputs: Inputs, min_purity: float = MIN_PURITY) -> DataFrame:
    """Windows the feature table keeps: ``recording_id, window_id, behavior, subject_id``."""
    w = _labelled_windows(inputs)
    kept = w.filter((F.col("majority") != UNKNOWN) & (F.col("top_share") >= min_purity))
    subj = inputs.subjects.select("recording_id", "subject_id")
    return kept.join(subj, "recording_id", "left").select(
        "recording_id", "window_id", F.col("majority").alias("behavior"), "subject_id"
    )


def subject_split(inputs: Inputs, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    return group_holdout(feature_windows(inputs), "subject_id", test_size, seed)


def group_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold out a fifth of the animals, whole; the held-out list is written as Parquet."""
    split = subject_split(Inputs(spark, data_dir))
    path = out_dir or run_folder(spark, "group-split")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _with_split(inputs: Inputs) -> DataFrame:
    return feature_windows(inputs).join(subject_split(inputs), "subject_id", "left")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level test split of feature windows keeping each behaviour's share."""
    w = feature_windows(Inputs(spark, data_dir))
    return split_by_class(w, ["recording_id", "window_id"], "behavior", TEST_SIZE).select(
        "recording_id", "window_id", "behavior", "split"
    )


def animal_folds(inputs: Inputs, k: int) -> DataFrame:
    """(subject_id, fold) of every animal with samples."""
    used = inputs.samples.select("recording_id").distinct()
    subjects = inputs.subjects.join(used, "recording_id", "left_semi")
    return group_folds(subjects, "subject_id", k)


def group_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Animals with samples assigned to ``k`` near-equal cross-validation folds."""
    return animal_folds(Inputs(spark, data_dir), k)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour labels of feature windows coded 0 … C−1 in ascending byte order."""
    labels = feature_windows(Inputs(spark, data_dir)).select("behavior").distinct()
    # One row per behaviour: a handful of rows.
    return labels.select("behavior", (F.row_number().over(Window.orderBy("behavior")) - 1).cast("long").alias("code"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced per-class weights over the training subjects' feature windows."""
    train = _with_split(Inputs(spark, data_dir)).filter(F.col("split") == "train")
    return balanced_weights(train, "behavior")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics standardised with training-subject means and population deviations."""
    inputs = Inputs(spark, data_dir)
    stats = ("mean", "median", "std", "min", "max", "range")
    b = basic_stats(spark, data_dir)
    wins = _with_split(inputs).select("recording_id", "window_id", "split")
    j = b.join(wins, ["recording_id", "window_id"])
    long = j.select("recording_id", "window_id", "axis", "split",
                    F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in stats])).alias("_s"))
    long = long.select("recording_id", "window_id", "axis", "split", "_s.statistic", "_s.value")
    train = F.col("split") == "train"
    params = long.groupBy("axis", "statistic").agg(
        F.avg(F.when(train, F.col("value"))).alias("_mu"), F.stddev_pop(F.when(train, F.col("value"))).alias("_sd")
    )
    out = long.join(F.broadcast(params), ["axis", "statistic"])
    scaled = F.when(F.col("value").isNull(), None).when(F.col("_sd") == 0, F.lit(0.0)).otherwise(
        (F.col("value") - F.col("_mu")) / F.col("_sd"))
    return out.select("recording_id", "window_id", "axis", "statistic", scaled.alias("scaled"))


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every behaviour cut to the size of the smallest, by seeded choice."""
    w = feature_windows(Inputs(spark, data_dir))
    return draw_without_replacement(w, ["recording_id", "window_id"], "behavior").select("recording_id", "window_id", "behavior")


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every behaviour redrawn with replacement to the size of the largest."""
    w = feature_windows(Inputs(spark, data_dir))
    return draw_with_replacement(w, ["recording_id", "window_id"], "behavior").select("behavior", "draw_id", "recording_id", "window_id")


def oversample_windows(spark: SparkSession, data_dir: str, size: int = 50, step: int = 25) -> DataFrame:
    """Member samples of whole windows redrawn, with replacement, to the number of the most common majority label.

    Windows are redrawn first; a drawn window's positions follow from its
    number, so its samples need no further join.
    """
    w = _labelled_windows(Inputs(spark, data_dir), size, step).select("recording_id", "window_id", "majority")
    drawn = draw_with_replacement(w, ["recording_id", "window_id"], "majority")
    first = F.col("window_id") * step
    return drawn.select("majority", "draw_id", "recording_id", "window_id", F.explode(F.sequence(first, first + size - 1)).alias("idx"))


def balance_windows(spark: SparkSession, data_dir: str, size: int = 50, step: int = 25) -> DataFrame:
    """Member samples of whole windows undersampled by majority label."""
    inputs = Inputs(spark, data_dir)
    w = _labelled_windows(inputs, size, step).select("recording_id", "window_id", "majority")
    chosen = draw_without_replacement(w, ["recording_id", "window_id"], "majority")
    members = sliding_window_members(inputs.samples.select("recording_id", "idx", "n_rec"), size, step)
    return members.join(chosen, ["recording_id", "window_id"]).select("recording_id", "window_id", "idx", "majority")


def sequences(windows: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Runs of ``length`` consecutive kept windows per recording, labelled by the last."""
    from tagflow.operators.series import number_rows

    numbered = number_rows(windows, ["recording_id"], F.floor(F.col("window_id") / F.lit(1 << 16)), ["window_id"], out="_pos")

    def build(spec):
        return {"first_window_id": F.lag("window_id", length - 1).over(spec)}

    s = over_series(numbered, build, ["recording_id"], "_pos", length - 1, 0)
    return s.filter(F.col("first_window_id").isNotNull()).select(
        "recording_id", F.col("window_id").alias("last_window_id"), "first_window_id", F.col("behavior").alias("label")
    )


def feature_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-window runs of feature windows per recording for sequence models."""
    return sequences(feature_windows(Inputs(spark, data_dir)))


def tail_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of training-subject sequences (by recording, then last window) is validation."""
    inputs = Inputs(spark, data_dir)
    w = _with_split(inputs).filter(F.col("split") == "train").drop("split", "subject_id")
    s = sequences(w)
    return tail_fraction(s, "recording_id", "last_window_id", VALIDATION_FRACTION).select(
        "recording_id", "last_window_id", "validation"
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, subjects and sorted classes per split and overall; 64 features each."""
    w = _with_split(Inputs(spark, data_dir))
    agg = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("subject_id").alias("n_subjects"),
           F.sort_array(F.collect_set("behavior")).alias("classes")]
    per = w.groupBy("split").agg(*agg)
    every = w.agg(*agg).select(F.lit("all").alias("split"), "*")
    return per.unionByName(every).select("split", "n_rows", "n_subjects", F.lit(len(FEATURE_COLUMNS)).cast("long").alias("n_features"), "classes")


def prepare_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with the grouping column (subject) and the 64 feature columns."""
    t = feature_table(Inputs(spark, data_dir))
    return t.filter(F.col("behavior") != UNKNOWN).select("recording_id", "window_id", F.col("subject_id").alias("group"), "behavior", *FEATURE_COLUMNS)


# Reference SQL over DuckDB views of the raw tables; seeded choices use md5('42:' || key).

FEATURE_WINDOWS_CTE = with_ctes(LABELLED_CTE, SUBJECTS_CTE, WINDOW_LABELS_CTE) + """
, fw AS (
  SELECT w.recording_id, w.window_id, w.majority AS behavior, s.subject_id
  FROM wlab w LEFT JOIN subjects s USING (recording_id) WHERE w.majority <> 'unknown' AND w.top >= 0.8 * w.size),
grp AS (SELECT DISTINCT subject_id FROM fw),
gsplit AS (
  SELECT subject_id, CASE WHEN row_number() OVER (ORDER BY md5('42:' || subject_id), subject_id) - 1
                              < ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split FROM grp),
fws AS (SELECT fw.*, g.split FROM fw JOIN gsplit g USING (subject_id))"""

GROUP_SPLIT_SQL = FEATURE_WINDOWS_CTE + "SELECT subject_id, split FROM gsplit"

ENCODE_LABELS_SQL = FEATURE_WINDOWS_CTE + """
SELECT behavior, CAST(row_number() OVER (ORDER BY behavior) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT behavior FROM fw)"""

CLASS_WEIGHTS_SQL = FEATURE_WINDOWS_CTE + """
, c AS (SELECT behavior, count(*) AS n_rows FROM fws WHERE split = 'train' GROUP BY behavior)
SELECT behavior, CAST(n_rows AS BIGINT) AS n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c"""

TRAINING_SUMMARY_SQL = FEATURE_WINDOWS_CTE + """
SELECT split, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects, CAST(64 AS BIGINT) AS n_features,
       list_sort(list(DISTINCT behavior)) AS classes FROM fws GROUP BY split
UNION ALL
SELECT 'all', count(*), count(DISTINCT subject_id), 64, list_sort(list(DISTINCT behavior)) FROM fws"""

FEATURE_SEQUENCES_SQL = FEATURE_WINDOWS_CTE + """
, n AS (SELECT *, lag(window_id, 9) OVER (PARTITION BY recording_id ORDER BY window_id) AS first_window_id FROM fw)
SELECT recording_id, window_id AS last_window_id, first_window_id, behavior AS label FROM n WHERE first_window_id IS NOT NULL"""

TAIL_VALIDATION_SPLIT_SQL = FEATURE_WINDOWS_CTE + """
, t AS (SELECT * FROM fws WHERE split = 'train'),
n AS (SELECT *, lag(window_id, 9) OVER (PARTITION BY recording_id ORDER BY window_id) AS first_window_id FROM t),
s AS (SELECT recording_id, window_id AS last_window_id FROM n WHERE first_window_id IS NOT NULL)
SELECT recording_id, last_window_id,
       row_number() OVER (ORDER BY recording_id, last_window_id) - 1 >= count(*) OVER () - floor(0.2 * count(*) OVER ()) AS validation
FROM s"""

GROUP_KFOLD_SQL = with_ctes(SUBJECTS_CTE) + """
, g AS (SELECT DISTINCT subject_id FROM subjects WHERE recording_id IN (SELECT recording_id FROM acc_samples)),
r AS (SELECT subject_id, row_number() OVER (ORDER BY md5('42:' || subject_id), subject_id) - 1 AS rk, count(*) OVER () AS n FROM g),
q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT subject_id, CAST(CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1) ELSE rem + (rk - rem * (q + 1)) // greatest(q, 1) END AS BIGINT) AS fold
FROM q"""

# Window statistics in long form joined with the subject split (same CTE chain as the statistics job).
SCALE_FEATURES_SQL = with_ctes(LABELLED_CTE, SUBJECTS_CTE, WINDOW_LABELS_CTE) + """
, fw AS (
  SELECT w.recording_id, w.window_id, w.majority AS behavior, s.subject_id
  FROM wlab w LEFT JOIN subjects s USING (recording_id) WHERE w.majority <> 'unknown' AND w.top >= 0.8 * w.size),
grp AS (SELECT DISTINCT subject_id FROM fw),
gsplit AS (
  SELECT subject_id, CASE WHEN row_number() OVER (ORDER BY md5('42:' || subject_id), subject_id) - 1
                              < ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split FROM grp),
fws AS (SELECT fw.*, g.split FROM fw JOIN gsplit g USING (subject_id)),
stats AS (""" + BASIC_STATS_SQL.replace("WITH ", "WITH ", 1) + """),
long AS (
  SELECT s.recording_id, s.window_id, s.axis, f.split, u.statistic, u.value
  FROM stats s JOIN fws f USING (recording_id, window_id)
  CROSS JOIN LATERAL (VALUES ('mean', s.mean), ('median', s.median), ('std', s.std), ('min', s.min),
                             ('max', s.max), ('range', s.range)) AS u(statistic, value)),
par AS (
  SELECT axis, statistic, avg(value) FILTER (WHERE split = 'train') AS mu,
         stddev_pop(value) FILTER (WHERE split = 'train') AS sd FROM long GROUP BY axis, statistic)
SELECT l.recording_id, l.window_id, l.axis, l.statistic,
       CASE WHEN l.value IS NULL THEN NULL WHEN p.sd = 0 THEN 0.0 ELSE (l.value - p.mu) / p.sd END AS scaled
FROM long l JOIN par p USING (axis, statistic)"""
