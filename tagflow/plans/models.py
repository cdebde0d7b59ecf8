"""Model jobs: the random forest fitted on training subjects and scored on held-out ones.

Training data is the feature table joined with the subject split. It is
written once to the session's shared checkpoint folder (``checkpoint``), so
the passes that models make over it never recompute the features and a lost
executor re-reads the stored table instead of replaying the whole lineage.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.expressions import UNKNOWN
from tagflow.operators.features import FEATURE_COLUMNS
from tagflow.operators.forest import ForestModel, cross_validated, fit_forest
from tagflow.operators.metrics import overall, pair_counts
from tagflow.operators.sampling import group_folds, group_holdout
from tagflow.plans.features import MIN_PURITY, feature_table, window_features
from tagflow.plans.inputs import Inputs
from tagflow.plans.training import TEST_SIZE, animal_folds
from tagflow.session import run_folder, shared_dir

# Settings searched by cross-validation: trees, depth and minimum rows per leaf.
GRID_TREES = (50, 100, 200)
GRID_DEPTHS = (10, 20, 30)
GRID_MIN_LEAF = (1, 2, 4)
CV_FOLDS = 5


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, stored in the shared checkpoint folder."""
    shared_dir(spark)
    return feature_table(Inputs(spark, data_dir)).checkpoint(eager=True)


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table with each window's ``split``."""
    return with_split(stored_features(spark, data_dir))


def with_split(table: DataFrame) -> DataFrame:
    return table.join(group_holdout(table, "subject_id", TEST_SIZE), "subject_id")


def trained_forest(table: DataFrame, **kwargs) -> ForestModel:
    return fit_forest(table.filter(F.col("split") == "train"), FEATURE_COLUMNS, **kwargs)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted forest (200 trees, depth 30) and describe it in one row."""
    table = split_features(spark, data_dir)
    model = trained_forest(table)
    rf = model.forest
    train = model.transform(table.filter(F.col("split") == "train"))
    acc = train.agg(F.avg((F.col("predicted") == F.col("behavior")).cast("double")).alias("train_accuracy"),
                    F.count(F.lit(1)).alias("train_rows"))
    return acc.select(
        F.lit(rf.getNumTrees).cast("long").alias("n_trees"),
        F.lit(rf.max_depth).cast("long").alias("max_depth"),
        F.lit(len(model.labels)).cast("long").alias("n_classes"),
        F.lit(len(FEATURE_COLUMNS)).cast("long").alias("n_features"),
        F.lit(rf.total_nodes).cast("long").alias("total_nodes"),
        "train_rows", "train_accuracy",
    )


def _scored_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ForestModel]:
    table = split_features(spark, data_dir)
    model = trained_forest(table)
    return model.transform(table.filter(F.col("split") == "test")), model


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted behaviour of every held-out feature window."""
    scored, _ = _scored_test(spark, data_dir)
    return scored.select("recording_id", "window_id", "behavior", "predicted")


def classify_recordings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the behaviour of every window of every recording, observed or not, and store the predictions.

    ``observed`` is the majority label, null where no observation covers most
    of the window. ``held_out`` tells windows of animals that the forest never
    saw. Windows with missing axis values are classified by their other axes.
    """
    inputs = Inputs(spark, data_dir)
    shared_dir(spark)
    every = window_features(inputs.calibrated_labelled, inputs.subjects, min_purity=0.0, drop_unknown=False).checkpoint(eager=True)
    table = with_split(every.filter((F.col("label_purity") >= MIN_PURITY) & (F.col("behavior") != UNKNOWN)))
    model = trained_forest(table)
    seen = table.filter(F.col("split") == "train").select("subject_id", F.lit(False).alias("_new")).distinct()
    scored = model.transform(every).join(seen, "subject_id", "left")
    out = scored.select(
        "recording_id", "window_id", "timestamp", F.when(F.col("behavior") != UNKNOWN, F.col("behavior")).alias("observed"),
        "predicted", F.array_max("probability").alias("confidence"), F.coalesce("_new", F.lit(True)).alias("held_out"))
    path = out_dir or run_folder(spark, "classified")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every training class for every held-out feature window."""
    scored, model = _scored_test(spark, data_dir)
    codes = spark.createDataFrame(list(enumerate(model.labels)), "code int, class string")
    long = scored.select("recording_id", "window_id", F.posexplode("probability").alias("code", "probability"))
    return long.join(F.broadcast(codes), "code").select(
        "recording_id", "window_id", F.col("class").alias("behavior"), "probability"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 64 features in the fitted forest, ranked descending."""
    table = split_features(spark, data_dir)
    imp = trained_forest(table).importances(spark)
    # 64 rows: ranking them needs no partitioning.
    return imp.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("long"))


def model_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted forest with scaler and label codes, load it, and predict again.

    One row per held-out window: the prediction before and after the round
    trip and whether they agree.
    """
    table = split_features(spark, data_dir)
    model = trained_forest(table)
    test = table.filter(F.col("split") == "test")
    scored = model.transform(test)
    path = out_dir or run_folder(spark, "forest-model")
    model.save(path)
    loaded = ForestModel.load(spark, path)
    again = loaded.transform(test).select("recording_id", "window_id", F.col("predicted").alias("predicted_loaded"))
    j = scored.select("recording_id", "window_id", "predicted").join(again, ["recording_id", "window_id"])
    return j.withColumn("identical", F.col("predicted") == F.col("predicted_loaded"))


def grid_scores(table: DataFrame, settings: Sequence[dict], parallelism: int = 8) -> list[float]:
    """Mean weighted F1 over the folds of ``table`` for each forest setting."""
    found = [[] for _ in settings]
    with ThreadPool(parallelism) as pool:
        for _, fold in itertools.groupby(cross_validated(table, FEATURE_COLUMNS, settings, parallelism=parallelism), lambda r: r[0]):
            for f, score in zip(found, pool.map(lambda r: overall(pair_counts(r[2], "behavior", "predicted")).first()["f1"], fold)):
                f.append(score)
    return [sum(f) / len(f) for f in found]


def forest_grid_search(spark: SparkSession, data_dir: str, out_dir: str | None = None, parallelism: int = 8,
                       settings: Sequence[dict] | None = None) -> DataFrame:
    """Cross-validate forest settings by weighted F1 over five subject folds, then refit and save the best.

    Folds hold whole training subjects, and everything that is fitted sees
    the other folds only. Returns one row per setting with its mean weighted
    F1 and ``best`` marking the refitted choice.
    """
    settings = settings or [{"num_trees": t, "max_depth": d, "min_instances": m}
                            for t, d, m in itertools.product(GRID_TREES, GRID_DEPTHS, GRID_MIN_LEAF)]
    train = split_features(spark, data_dir).filter(F.col("split") == "train")
    folded = train.join(group_folds(train, "subject_id", CV_FOLDS), "subject_id").checkpoint(eager=True)
    scores = grid_scores(folded, settings, parallelism)
    best = max(range(len(settings)), key=scores.__getitem__)
    fit_forest(train, FEATURE_COLUMNS, **settings[best]).save(out_dir or run_folder(spark, "best-forest"))
    rows = [(s["num_trees"], s["max_depth"], s["min_instances"], float(f), i == best) for i, (s, f) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, min_leaf int, mean_f1 double, best boolean")


def cross_validate_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """Predict every feature window by a forest that never saw its animal.

    Animals are dealt to five folds and each fold is predicted by a forest of
    the other four. Writes the predictions, and per animal its number of
    windows, accuracy and weighted F1 (``scores``).
    """
    out = out_dir or run_folder(spark, "cross-validation")
    folds = animal_folds(Inputs(spark, data_dir), CV_FOLDS)
    # Stored with the folds: they come from the raw samples, which each pass over the table would read again.
    table = stored_features(spark, data_dir).join(folds, "subject_id").checkpoint(eager=True)
    columns = ["recording_id", "window_id", "subject_id", "fold", "behavior", "predicted"]
    scored = [s.select(columns) for _, _, s in cross_validated(table, FEATURE_COLUMNS, [settings])]
    every = reduce(DataFrame.union, scored, table.withColumn("predicted", F.lit("")).select(columns).limit(0))
    every.write.mode("overwrite").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    sizes = stored.groupBy("subject_id").agg(F.count("*").alias("n_windows"))
    scores = overall(pair_counts(stored, "behavior", "predicted", "subject_id")).withColumnRenamed("model", "subject_id")
    sizes.join(scores, "subject_id").select("subject_id", "n_windows", "accuracy", "f1").write.mode("overwrite").parquet(f"{out}/scores")
    return stored
