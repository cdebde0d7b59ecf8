"""Forest jobs: what is held out, and what each forest may see."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.operators import forest
from tagflow.operators.features import FEATURE_COLUMNS
from tagflow.plans import models as M
from tagflow.plans import training as TR
from tagflow.plans import windows as W

SMALL = {"num_trees": 10, "max_depth": 8}


def test_validation_rows_do_not_enter_scaler_or_weights(spark, monkeypatch):
    # Made-up windows: each fold has its own feature value and its own share of behaviours.
    rows = [(f, "a" if i % (f + 2) else "b", float(f * 100)) for f in range(3) for i in range(60)]
    table = spark.createDataFrame(rows, "fold long, behavior string, v double")
    seen, fit = [], forest.fit_scaler

    def watched(train, features):
        seen.append(fit(train, features))
        return seen[-1]

    monkeypatch.setattr(forest, "fit_scaler", watched)
    scored = {(k, i): s.count() for k, i, s in forest.cross_validated(table, ["v"], [SMALL, SMALL | {"num_trees": 5}], parallelism=2)}
    assert scored == {(k, i): 60 for k in range(3) for i in range(2)}
    assert [s.means["v"] for s in seen] == [150.0, 100.0, 50.0]
    alone = next(forest.cross_validated(table.where("fold = 0"), ["v"]))[2]
    assert alone.where("predicted is null").count() == 60


def test_trees_grow_on_as_few_partitions_as_keep_the_cores_busy(spark, monkeypatch):
    assert [forest.training_partitions(n, 12) for n in (0, 5000, 12 << 12, 700_000, 4_200_000)] == [1, 1, 12, 12, 72]
    seen, grow = [], forest.forest_pipeline

    def watched(*args, **settings):
        pipeline = grow(*args, **settings)
        fit = pipeline.fit
        pipeline.fit = lambda data: seen.append(data.rdd.getNumPartitions()) or fit(data)
        return pipeline

    monkeypatch.setattr(forest, "forest_pipeline", watched)
    rows = spark.range(0, 600, 1, 30).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("behavior"), (F.col("id") % 3).cast("double").alias("v"))
    forest.fit_forest(rows, ["v"], **SMALL)
    assert seen == [1]


def test_a_loaded_forest_predicts_from_the_same_stored_features(spark, medium_dir, monkeypatch):
    built, table = [], M.feature_table
    monkeypatch.setattr(M, "feature_table", lambda inputs: built.append(inputs) or table(inputs))
    monkeypatch.setattr(M, "trained_forest", lambda rows: forest.fit_forest(rows.where("split = 'train'"), FEATURE_COLUMNS, **SMALL))
    out = M.model_io(spark, medium_dir)
    assert len(built) == 1 and out.count() and out.where("not identical").count() == 0


def test_grid_search_marks_one_setting_as_best(spark, medium_dir, tmp_path):
    grid = [{"num_trees": 1, "max_depth": 1, "min_instances": 1}, {"num_trees": 10, "max_depth": 8, "min_instances": 1}]
    found = M.forest_grid_search(spark, medium_dir, str(tmp_path), settings=grid).collect()
    assert [r.best for r in found] == [False, True] and found[0].mean_f1 < found[1].mean_f1 <= 1
    assert forest.ForestModel.load(spark, str(tmp_path)).forest.getNumTrees == 10


def test_every_animal_is_predicted_by_a_forest_that_never_saw_it(spark, medium_dir, tmp_path):
    out = M.cross_validate_forest(spark, medium_dir, str(tmp_path), **SMALL)
    kept = TR.feature_windows(TR.Inputs(spark, medium_dir))
    keys = ["recording_id", "window_id", "subject_id", "behavior"]
    assert sorted(out.select(keys).collect()) == sorted(kept.select(keys).collect())
    folds = {r.subject_id: r.fold for r in TR.group_kfold(spark, medium_dir).collect()}
    rows = out.collect()
    assert all(folds[r.subject_id] == r.fold for r in rows)
    hits = sum(r.predicted == r.behavior for r in rows)
    assert hits > 0.7 * len(rows)
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert sum(r.n_windows * r.accuracy for r in scores) == pytest.approx(hits)


def test_all_windows_are_classified(spark, medium_dir):
    out = {(r.recording_id, r.window_id): r for r in M.classify_recordings(spark, medium_dir).collect()}
    windows = W.window_metadata(spark, medium_dir).collect()
    assert len(out) == len(windows)
    test = {r.subject_id for r in TR.group_split(spark, medium_dir).where("split = 'test'").collect()}
    trained = {w.behavior for w in windows} - {"unknown"}
    for w in windows:
        r = out[w.recording_id, w.window_id]
        assert (r.timestamp, r.observed) == (w.timestamp, None if w.behavior == "unknown" else w.behavior)
        assert r.predicted in trained and 0 < r.confidence <= 1
        assert r.held_out or w.subject_id not in test


def test_windows_are_redrawn_whole(spark, medium_dir):
    out = TR.oversample_windows(spark, medium_dir)
    sizes = {r.majority: r["count"] for r in W.window_label(spark, medium_dir).groupBy("majority").count().collect()}
    draws = out.groupBy("majority", "draw_id").agg(F.count("*").alias("n"), F.min("idx").alias("low"), F.max("idx").alias("high"), F.min("window_id").alias("w"))
    assert draws.where("n <> 50 or high - low <> 49 or low <> 25 * w").count() == 0
    assert {r.majority: r["count"] for r in draws.groupBy("majority").count().collect()} == dict.fromkeys(sizes, max(sizes.values()))


def test_best_split_equals_brute_force():
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, forest.BINS, (60, 4)).astype(np.uint8), rng.integers(0, 3, 60)
    copies, weights = rng.integers(1, 4, 60).astype(float), np.array([1.0, 0.5, 2.0])

    def purity(rows):
        w = np.bincount(y[rows], copies[rows], 3) * weights
        return (w**2).sum() / w.sum()

    drawn = np.array([[2, 0, 3]])
    slot, cut, gain = forest.best_splits(forest.histograms(x, y, copies, np.zeros(60, dtype=int), drawn, 3), weights, 5)
    gains = {(j, c): purity(x[:, f] <= c) + purity(x[:, f] > c) - purity(x[:, f] >= 0) for j, f in enumerate(drawn[0])
             for c in range(forest.BINS - 1) if min(copies[x[:, f] <= c].sum(), copies[x[:, f] > c].sum()) >= 5}
    assert gain[0] == pytest.approx(max(gains.values())) and gains[slot[0], cut[0]] == pytest.approx(gain[0])


def test_large_nodes_are_split_by_all_tasks_together(spark, monkeypatch):
    # Made-up rows: the behaviour follows from two of three features; a third holds only noise.
    rows = spark.range(0, 4000, 1, 5).select(F.rand(1).alias("u"), F.rand(2).alias("v"), F.rand(3).alias("noise"))
    rows = rows.withColumn("behavior", F.when(F.col("u") < 0.3, "a").when(F.col("v") < 0.5, "b").otherwise("c")).cache()
    monkeypatch.setattr(forest, "NODE_ROWS", 500)
    monkeypatch.setattr(forest, "LEAST_ROWS", 100)
    model = forest.fit_forest(rows, ["u", "v", "noise"], num_trees=12, max_depth=9)
    parts = [node for _, node in model.forest.branches if node >= 0]
    assert model.forest.getNumTrees == 12 and len(parts) > 12 * 4
    hits = model.transform(rows).select((F.col("predicted") == F.col("behavior")).cast("int").alias("hit"), F.aggregate("probability", F.lit(0.0), lambda a, b: a + b).alias("sum"))
    found = hits.agg(F.avg("hit"), F.min("sum"), F.max("sum")).first()
    assert found[0] > 0.97 and found[1:] == pytest.approx((1, 1))
    importance = {r.feature: r.importance for r in model.importances(spark).collect()}
    assert sum(importance.values()) == pytest.approx(1) and importance["noise"] < 0.1
    again = forest.fit_forest(rows, ["u", "v", "noise"], num_trees=12, max_depth=9)
    assert all(a.packed() == b.packed() for a, b in zip(model.forest.branches.values(), again.forest.branches.values()))


def test_a_single_training_row_is_enough(spark):
    rows = spark.createDataFrame([("a", 1.0)], "behavior string, v double")
    assert forest.fit_forest(rows, ["v"], num_trees=5).transform(rows).first().predicted == "a"


def test_settings_that_differ_in_size_are_parts_of_one_forest(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [("abc"[int(a > 0) + int(a * b > 0.3)], float(a), float(b)) for a, b in rng.normal(size=(800, 2))]
    table = spark.createDataFrame(rows, "behavior string, a double, b double")
    settings = [{"num_trees": t, "max_depth": d, "min_instances": m} for t, d, m in ((2, 3, 1), (5, 12, 1), (3, 12, 4))]
    alone = [forest.fit_forest(table, ["a", "b"], **s).forest for s in settings]
    seen, grow = [], forest.forest_pipeline
    monkeypatch.setattr(forest, "forest_pipeline", lambda *args, **s: seen.append(s["num_trees"]) or grow(*args, **s))
    together = [m.forest for m in forest.fit_forests(table, ["a", "b"], settings)]
    assert seen == [5, 3]
    for one, other, s in zip(alone, together, settings):
        assert other.getNumTrees == s["num_trees"] and other.max_depth == s["max_depth"]
        assert {at: b.packed() for at, b in one.branches.items()} == {at: b.packed() for at, b in other.branches.items()}


def test_folds_are_dealt_once_and_stored(spark, small_dir, tmp_path, monkeypatch):
    class Seen(Exception):
        pass

    def watched(table, *args, **kwargs):
        raise Seen(table._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(M, "cross_validated", watched)
    for job in (M.cross_validate_forest, M.forest_grid_search):
        with pytest.raises(Seen) as plan:
            job(spark, small_dir, str(tmp_path))
        assert "ExistingRDD" in str(plan.value) or "LogicalRDD" in str(plan.value)
        assert "Join" not in str(plan.value)
