"""The feature table against a plain per-window aggregation."""

import datetime as dt

import numpy as np
import pandas as pd

from tagflow.operators import features as OF
from tagflow.operators.windows import sliding_window_members
from tagflow.plans.features import window_features
from pyspark.sql import functions as F


def made_up_samples(spark, lengths=(260, 49, 131)):
    rng = np.random.default_rng(5)
    start = dt.datetime(2021, 5, 1)
    rows = []
    for rec, n in enumerate(lengths):
        x = rng.normal(size=(n, 3)).round(3)
        x[100:160] = 0.1
        for i in range(n):
            if rec == 2 and i == 60:
                continue
            axes = [None if rec == 0 and i == 210 and a == 1 else float(x[i, a]) for a in range(3)]
            label = None if i < 10 else ("walk", "rest", "unknown")[i // 25 % 3]
            rows.append((rec, i, start + dt.timedelta(milliseconds=20 * i), label, f"animal-{rec}", *axes))
    schema = "recording_id long, idx long, ts timestamp, behavior string, subject_id string, acc_x double, acc_y double, acc_z double"
    return spark.createDataFrame(rows, schema)


def test_blocks_of_windows_give_the_features_of_each_window(spark, monkeypatch):
    monkeypatch.setattr(OF, "BLOCK_WINDOWS", 3)
    samples = made_up_samples(spark)
    found = window_features(samples, min_purity=0.0, drop_unknown=False).toPandas()
    members = sliding_window_members(samples, 50, 25, n_col=None)
    extra = [F.mode("behavior", True).alias("behavior"), F.min("ts").alias("timestamp"), F.min("subject_id").alias("subject_id")]
    wanted = OF.all_features(members, 50, 50.0, extra).toPandas()
    keys = ["recording_id", "window_id"]
    found, wanted = (t.sort_values(keys).reset_index(drop=True) for t in (found, wanted))
    assert len(found) == 9 + 2
    columns = [*keys, "behavior", "timestamp", "subject_id", *OF.FEATURE_COLUMNS]
    pd.testing.assert_frame_equal(found[columns], wanted[columns], check_dtype=False, rtol=1e-9, atol=1e-9)


def test_majority_takes_the_smallest_of_equally_frequent_labels():
    label, count = OF.majority_labels(np.array([[2, 1, 2, 1, 0], [-1, -1, -1, 3, -1], [-1, -1, -1, -1, -1]]))
    assert list(zip(label.tolist(), count.tolist())) == [(1, 2), (3, 1), (-1, 0)]


def test_feature_table_does_not_copy_samples_into_every_window(spark):
    plan = window_features(made_up_samples(spark))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "window_id" not in plan.split("Exchange hashpartitioning")[1]
