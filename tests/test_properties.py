"""Property and brute-force tests for jobs whose result is not one fixed table."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagflow.operators.filters import Design, ZeroPhase, butterworth, filter_series, response_rows
from tagflow.operators.sampling import group_folds, group_holdout, oversample, stratified_split, undersample
from tagflow.plans import filters as FL
from tagflow.plans import models as M
from tagflow.plans import training as TR


# --- filters -----------------------------------------------------------------

def test_butterworth_gain_at_cutoff_is_half_power():
    for btype, wn in (("low", 0.4), ("high", 0.04)):
        b, a = butterworth(4, wn, btype)
        z = np.exp(-1j * np.pi * wn)
        h = np.polyval(b[::-1], z) / np.polyval(a[::-1], z)
        assert abs(abs(h) ** 2 - 0.5) < 1e-9
    b, a = butterworth(4, (0.04, 0.8), "band")
    assert len(b) == len(a) == 9


def test_zero_phase_gain_and_chunking():
    b, a = butterworth(4, 0.04, "high")
    zp = ZeroPhase(b, a)
    x = np.random.default_rng(1).normal(size=(6000, 2))
    whole = zp.apply(x)
    m, c, parts = zp.length, 2500, []
    for s in range(0, 6000, c):
        lo, hi = max(0, s - m), min(6000, s + c + m)
        y = zp.apply(x[lo:hi], lo == 0, hi == 6000)
        parts.append(y[s - lo:s - lo + min(c, 6000 - s)])
    assert np.abs(np.concatenate(parts) - whole).max() < 1e-12
    t = np.arange(4000)
    lp = ZeroPhase(*butterworth(4, 0.4, "low"))
    sine = np.sin(np.pi * 0.4 * t)[:, None]
    out = lp.apply(sine)
    gain = out[1000:3000, 0] @ sine[1000:3000, 0] / (sine[1000:3000, 0] @ sine[1000:3000, 0])
    assert abs(gain - 0.5) < 1e-6


def test_spark_filter_matches_whole_series_kernel(spark):
    rng = np.random.default_rng(7)
    rows, rates = [], {1: 25, 2: 50, 3: 200}
    for rec, n in ((1, 3000), (2, 3500), (3, 10)):
        v = rng.normal(size=n)
        for i in range(n):
            # Made-up samples; one value missing in the first series.
            rows.append((rec, i, n, None if (rec == 1 and i == 500) else float(v[i]), rates[rec]))
    df = spark.createDataFrame(rows, "recording_id long, idx long, n_rec long, acc_x double, rate int")
    design = Design(4, (5.0,), "low")
    out = filter_series(df.withColumn("margin", response_rows(design, F.col("rate"))), design, columns=["acc_x"], chunk_rows=1000)
    got = out.toPandas().sort_values(["recording_id", "idx"])
    for rec, rate in rates.items():
        src = pd.DataFrame([r[:4] for r in rows if r[0] == rec], columns=["r", "i", "n", "v"])
        filled = src["v"].interpolate(limit_direction="both").to_numpy()[:, None]
        want = ZeroPhase(*butterworth(4, 5.0 / (rate / 2), "low")).apply(filled)[:, 0]
        have = got[got.recording_id == rec]["acc_x"].to_numpy()
        ok = ~src["v"].isna().to_numpy()
        assert np.allclose(have[ok], want[ok], atol=1e-10)
        assert np.isnan(have[~ok]).all()


def test_plans_do_not_grow_with_the_number_of_rates(spark, tmp_path):
    """Three and forty sampling rates give plans of the same size for adaptive means and filters."""
    from tagflow.plans import samples as S

    sizes = []
    for n_rates in (3, 40):
        folder = f"{tmp_path}/{n_rates}"
        # Made-up recordings, each at its own rate.
        raw = [(r * 1000 + i, r, f"2024-05-01 00:00:{i * (5 + r) // 1000:02d}.{i * (5 + r) % 1000:03d}", 0.1 * i, 0.0, 1.0)
               for r in range(n_rates) for i in range(60)]
        spark.createDataFrame(raw, "sample_id long, recording_id long, datetime string, accX double, accY double, accZ double").write.parquet(f"{folder}/acc_samples.parquet")
        spark.createDataFrame([(r, f"r{r}", "l") for r in range(n_rates)], "id long, recording_id string, logger_id string").write.parquet(f"{folder}/recordings.parquet")
        static, low = S.adaptive_static(spark, folder), FL.lowpass_filter(spark, folder)
        assert static.select("width").distinct().count() >= 0.8 * n_rates
        plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (static, low)]
        sizes.append([plan.count("\n") for plan in plans])
    assert sizes[0] == sizes[1]


def test_filter_jobs_keep_every_sample(spark, small_dir):
    for job in (FL.lowpass_filter, FL.highpass_filter, FL.bandpass_filter):
        out = job(spark, small_dir)
        assert out.count() == out.select("recording_id", "idx").distinct().count()


# --- seeded sampling -----------------------------------------------------------

@pytest.fixture(scope="module")
def labelled_rows(spark):
    rng = np.random.default_rng(3)
    # Made-up rows: a heavy class holding most rows, a light one, and one of a single row.
    labels = ["a"] * 700 + ["b"] * 290 + ["c"] * 10 + ["d"]
    groups = [f"g{int(x)}" for x in rng.integers(0, 23, len(labels))]
    return spark.createDataFrame([(i, lab, g) for i, (lab, g) in enumerate(zip(labels, groups))], "id long, label string, grp string")


def test_group_holdout_exact_and_stable(labelled_rows):
    a = group_holdout(labelled_rows, "grp").toPandas()
    b = group_holdout(labelled_rows.repartition(7), "grp").toPandas()
    g = labelled_rows.select("grp").distinct().count()
    assert (a.split == "test").sum() == math.ceil(0.2 * g)
    assert a.sort_values("grp").reset_index(drop=True).equals(b.sort_values("grp").reset_index(drop=True))


def test_group_folds_sizes(labelled_rows):
    f = group_folds(labelled_rows, "grp", 5).toPandas()
    g = len(f)
    sizes = f.groupby("fold").size().reindex(range(5), fill_value=0).to_numpy()
    want = [math.ceil(g / 5) if k < g % 5 else g // 5 for k in range(5)]
    assert list(sizes) == want


def test_stratified_quota(labelled_rows):
    s = stratified_split(labelled_rows, ["id"], "label", 0.2).toPandas()
    n = len(s)
    test = s[s.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for lab, grp in s.groupby("label"):
        exact = math.ceil(0.2 * n) * len(grp) / n
        assert abs((grp.split == "test").sum() - exact) < 1


def test_under_and_oversample_sizes(labelled_rows):
    u = undersample(labelled_rows, ["id"], "label").toPandas()
    assert set(u.groupby("label").size()) == {1}
    assert u.id.is_unique
    o = oversample(labelled_rows, ["id"], "label", chunk=128).toPandas()
    assert set(o.groupby("label").size()) == {700}
    assert (o.groupby("label").draw_id.nunique() == 700).all()
    src = labelled_rows.toPandas().set_index("id")
    assert (src.loc[o.id, "label"].to_numpy() == o.label.to_numpy()).all()


# --- metrics -------------------------------------------------------------------

def _brute(truth, pred):
    labels = sorted(set(truth) | set(pred))
    out = {}
    for lab in labels:
        tp = sum(1 for t, p in zip(truth, pred) if t == p == lab)
        npred = sum(1 for p in pred if p == lab)
        ntrue = sum(1 for t in truth if t == lab)
        pr = tp / npred if npred else 0.0
        rc = tp / ntrue if ntrue else 0.0
        f1 = 2 * pr * rc / (pr + rc) if pr + rc else 0.0
        out[lab] = (pr, rc, f1, ntrue)
    return out


# --- forest --------------------------------------------------------------------

def test_forest_learns_and_round_trips(spark, medium_dir):
    probs = M.forest_probabilities(spark, medium_dir).toPandas()
    preds = M.forest_predict(spark, medium_dir).toPandas()
    assert len(preds) > 0
    assert (preds.behavior == preds.predicted).mean() >= 0.7
    sums = probs.groupby(["recording_id", "window_id"]).probability.sum()
    assert np.allclose(sums.to_numpy(), 1.0, atol=1e-9)
    top = probs.loc[probs.groupby(["recording_id", "window_id"]).probability.idxmax()]
    merged = top.merge(preds, on=["recording_id", "window_id"], suffixes=("_p", ""))
    assert (merged.behavior_p == merged.predicted).all()
    imp = M.feature_importance(spark, medium_dir).toPandas()
    assert len(imp) == 64 and abs(imp.importance.sum() - 1) < 1e-9 and (imp.importance >= 0).all()
    io = M.model_io(spark, medium_dir, os.path.join(tempfile.mkdtemp(prefix="tagflow-model-"), "m")).toPandas()
    assert io.identical.all()


def test_training_windows_never_cross_split(spark, medium_dir):
    w = TR._with_split(TR.Inputs(spark, medium_dir)).toPandas()
    assert (w.groupby("subject_id").split.nunique() == 1).all()
    seqs = TR.feature_sequences(spark, medium_dir).toPandas()
    assert (seqs.first_window_id < seqs.last_window_id).all()


# --- HMM and sequence-model kernels --------------------------------------------


# --- sample-level jobs without reference SQL ------------------------------------

def _resample_brute(samples: pd.DataFrame, width_ms: int = 40) -> pd.DataFrame:
    out = []
    for rec, g in samples.groupby("recording_id"):
        t = g.ts.astype("int64") // 1000  # microseconds
        day0 = (t.min() // 86_400_000_000) * 86_400_000_000
        b = (t - day0) // (width_ms * 1000)
        means = g.assign(b=b.to_numpy()).groupby("b")[["acc_x", "acc_y", "acc_z"]].mean()
        grid = means.reindex(range(int(b.min()), int(b.max()) + 1))
        filled = grid.interpolate(method="linear")
        filled["recording_id"] = rec
        filled["bin_start"] = pd.to_datetime((day0 + filled.index.to_numpy() * width_ms * 1000) * 1000)
        out.append(filled.reset_index(drop=True))
    return pd.concat(out, ignore_index=True)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_resample_matches_brute_force(spark, request, which):
    from tagflow.plans import samples as S

    d = request.getfixturevalue(which)
    raw = S.ingest_raw_samples(spark, d).toPandas()
    unset = raw.ts == pd.Timestamp("2000-01-01")
    own_bin = raw[unset].groupby(["recording_id", "ts"])[["acc_x", "acc_y", "acc_z"]].mean().reset_index().rename(columns={"ts": "bin_start"})
    want = pd.concat([_resample_brute(raw[~unset]), own_bin]).sort_values(["recording_id", "bin_start"]).reset_index(drop=True)
    got = S.resample(spark, d).toPandas().sort_values(["recording_id", "bin_start"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.recording_id.to_numpy() == want.recording_id.to_numpy()).all()
    assert (pd.to_datetime(got.bin_start).to_numpy() == want.bin_start.to_numpy()).all()
    for c in ("acc_x", "acc_y", "acc_z"):
        a, b = got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float)
        assert (np.isnan(a) == np.isnan(b)).all()
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-12)


def test_standardize_orientation_points_mean_along_z(spark, medium_dir):
    from tagflow.plans import samples as S

    raw = S.ingest_raw_samples(spark, medium_dir).toPandas()
    out = S.standardize_orientation_job(spark, medium_dir).toPandas()
    assert len(out) == len(raw)
    for rec, g in out.groupby("recording_id"):
        src = raw[raw.recording_id == rec][["acc_x", "acc_y", "acc_z"]].dropna()
        m = src.mean().to_numpy()
        rot = g[["acc_x", "acc_y", "acc_z"]].dropna().mean().to_numpy()
        norm = np.linalg.norm(m)
        gdir = m / norm
        if np.hypot(gdir[0], gdir[1]) > 1e-3:
            assert np.allclose(rot, [0.0, 0.0, norm], atol=1e-9)


def test_balance_windows_whole_windows(spark, medium_dir):
    from tagflow.plans import windows as W

    out = TR.balance_windows(spark, medium_dir).toPandas()
    labels = W.window_label(spark, medium_dir).toPandas()
    per_window = out.groupby(["recording_id", "window_id"]).size()
    assert (per_window == 50).all()
    chosen = out.drop_duplicates(["recording_id", "window_id"])
    m = labels.groupby("majority").size().min()
    assert set(chosen.groupby("majority").size()) == {m}
    assert chosen.majority.nunique() == labels.majority.nunique()


def test_feature_table_agrees_with_statistics_jobs(spark, medium_dir):
    from tagflow.plans import features as FT

    table = FT.feature_table(FT.Inputs(spark, medium_dir)).toPandas()
    assert len(table.columns) == 6 + 64
    stats = FT.basic_stats(spark, medium_dir).toPandas()
    x = stats[stats.axis == "x"].merge(table, on=["recording_id", "window_id"])
    assert len(x) == len(table)
    assert np.allclose(x["mean"], x["acc_x_mean"], equal_nan=True)
    assert (table.behavior != "unknown").all() and (table.label_purity >= 0.8).all()


# --- sources -------------------------------------------------------------------

def test_column_aliases_resolve_in_priority_order():
    from tagflow.sources.samples import resolve_columns

    m = resolve_columns(["id", "tag_id", "timestamp", "ax", "accY", "acc_z"])
    assert m == {"recording_id": "tag_id", "datetime": "timestamp", "acc_x": "ax", "acc_y": "accY", "acc_z": "acc_z"}
    assert resolve_columns(["id", "time", "x", "y", "z"])["recording_id"] == "id"
    with pytest.raises(ValueError):
        resolve_columns(["bird_id", "x", "y", "z"])


# --- streaming -----------------------------------------------------------------


# --- plans ---------------------------------------------------------------------


def test_filters_follow_each_recordings_own_rate(spark):
    """A 5 Hz wave keeps half its amplitude after both passes of a 5 Hz low-pass, whatever the rate."""
    from tagflow.plans.filters import filter_at_own_rate

    frames = []
    for rec, hz in enumerate((20, 25, 50, 25)):
        n = 2000 if rec < 3 else 5
        t = np.arange(n) / hz
        frames.append(pd.DataFrame({"recording_id": rec, "idx": np.arange(n), "n_rec": n, "ts": pd.Timestamp("2024-01-01") + pd.to_timedelta(t, unit="s").round("us"),
                                    "acc_x": np.sin(2 * np.pi * 5 * t + 0.3), "acc_y": 1.0, "acc_z": 0.0}))
    got = filter_at_own_rate(spark.createDataFrame(pd.concat(frames)), 5.0, "low").toPandas()
    assert len(got) == 6005 and not got.isna().any().any()
    for rec in range(3):
        x = got[got.recording_id == rec].sort_values("idx").acc_x.to_numpy()[500:1500]
        assert abs(np.sqrt(2 * np.mean(x ** 2)) - 0.5) < 0.01


def test_a_missing_path_costs_only_itself(spark, tmp_path):
    from tagflow.sources.files import read_sample_files

    for name in ("a", "b"):
        spark.range(10).write.parquet(str(tmp_path / name))
    assert read_sample_files(spark, [[str(tmp_path / n) for n in ("a", "gone", "b")]]).count() == 20


def test_absent_field_notes_mean_no_calibration_and_no_subjects(spark, small_dir, tmp_path):
    from tagflow.plans.inputs import Inputs

    for name in ("acc_samples", "recordings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    inputs = Inputs(spark, str(tmp_path))
    assert set(inputs.params.values()) == {0.0, 1.0}
    assert inputs.tables.deployments.count() == 0 and inputs.subjects.count() == inputs.tables.recordings.count()


def test_labels_follow_the_clock_offset(spark):
    from tagflow.operators.labels import label_samples

    samples = spark.sql("""SELECT 1 AS recording_id, id AS sample_id, timestamp_seconds(id) AS ts FROM range(200)""")
    seen = spark.sql("""SELECT 1 AS recording_id, 1 AS obs_seq, 'feeding' AS behavior, true AS usable,
                               timestamp_seconds(100) AS start_time, timestamp_seconds(110) AS end_time""")
    for offset, first in ((0.0, 100), (90.0, 10), (-30.0, 130)):
        got = label_samples(samples, seen, offset_seconds=offset).filter("behavior = 'feeding'").select("sample_id").toPandas()
        assert sorted(got["sample_id"]) == list(range(first, first + 11))


def test_samples_of_a_long_series_meet_their_series_row_in_many_parts(spark):
    from tagflow.operators.series import join_per_series

    samples = spark.sql("SELECT if(id < 90, 1, 2) AS recording_id, if(id < 90, id, id - 90) AS idx FROM range(100)")
    table = spark.createDataFrame([(1, 89, 0.5), (2, 9, 1.5)], "recording_id int, last long, v double")
    got = join_per_series(samples, table, "last", chunk_rows=10).toPandas()
    assert len(got) == 100
    assert (got["v"] == got["recording_id"] - 0.5).all()


def test_ingest_stores_samples_and_rejected_rows(spark, odd_dir, tmp_path):
    from tagflow.plans.samples import ingest_raw_samples

    got = ingest_raw_samples(spark, odd_dir, str(tmp_path)).count()
    rejected = spark.read.parquet(f"{tmp_path}/rejected").count()
    assert got == spark.read.parquet(f"{tmp_path}/samples").count() > 0
    assert got + rejected == spark.read.parquet(f"{odd_dir}/acc_samples.parquet").count()


def test_resample_fills_a_pause_of_years(spark):
    from tagflow.operators.signal import resample_bins

    # 2001-09-09 and three years later, one bin per 1,000 seconds; made up for this test.
    first, last = 1_000_000_000, 1_094_608_000
    rows = [(1, first, 0.0, None), (1, last, 1.0, 5.0), (2, first, 2.0, None)]
    s = spark.createDataFrame(rows, "recording_id long, s long, acc_x double, acc_y double").withColumn("ts", F.timestamp_seconds("s"))
    out = resample_bins(s, 0.001, ("acc_x", "acc_y"), grid_bins=1000)
    place = (F.unix_seconds("bin_start") - first) / (last - first)
    stats = out.where("recording_id = 1").agg(F.count("*"), F.max(F.abs(F.col("acc_x") - place)), F.count("acc_y")).first()
    assert stats[0] == (last - first) // 1000 + 1 and stats[1] < 1e-9 and stats[2] == 1
    assert out.where("recording_id = 2").count() == 1
    sizes = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 0.5 * stats[0]


def test_gravity_points_along_the_chosen_axis(spark, medium_dir):
    from tagflow.plans import samples as S

    raw = S.ingest_raw_samples(spark, medium_dir).toPandas()
    out = S.orient_gravity(spark, medium_dir).toPandas()
    axes = ["acc_x", "acc_y", "acc_z"]
    assert len(out) == 2 * len(raw)
    both = out.merge(raw, on=["recording_id", "idx"], suffixes=("", "_raw"))
    lengths = (np.linalg.norm(both[a].to_numpy(dtype=float), axis=1) for a in (axes, [f"{a}_raw" for a in axes]))
    assert np.allclose(*lengths, equal_nan=True)
    for (axis, rec), g in out.groupby(["gravity_axis", "recording_id"]):
        mean = raw[raw.recording_id == rec][axes].dropna().mean().to_numpy()
        want = np.linalg.norm(mean) * np.array([axis == "x", axis == "y", False])
        assert np.allclose(g[axes].dropna().mean().to_numpy(), want, atol=1e-9) or np.linalg.norm(np.cross(mean, want)) <= 1e-3 * np.linalg.norm(mean) ** 2
