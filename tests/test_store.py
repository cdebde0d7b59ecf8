"""Merging downloads into the stored sample table, and classification while they arrive.

The samples are made up for these tests, except where the sample tables are named.
"""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tagflow.operators.series import TIME_BUCKET_COLUMN
from tagflow.plans.inputs import Inputs
from tagflow.sources.samples import SAMPLE_COLUMNS, ingest_samples
from tagflow.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def downloads(spark):
    """Raw rows of three recordings dealt to four downloads, and the register."""
    r = random.Random(2)
    start = datetime.datetime(2024, 5, 1, 22, 10)
    rows = []
    for i in range(3000):
        rec = r.choice([1, 1, 1, 2, 9])
        when = start + datetime.timedelta(milliseconds=r.randrange(0, 6 * 3600 * 1000, 500))
        text = r.choices([when.isoformat(" ", "milliseconds"), "2000-01-01 00:00:00.000", None, "0000-00-00 00:00:00.000"], (90, 8, 1, 1))[0]
        rows.append((i * 1000, rec, text, r.random(), None if i % 50 == 0 else r.random(), 1.0))
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["acc_samples"])
    register = spark.createDataFrame([(1, "a", "l"), (2, "b", "l"), (3, "c", "l")], RAW_SCHEMAS["recordings"])
    # The last download holds one hour only.
    late = (F.col("datetime") >= "2024-05-02 01:00") & (F.col("datetime") < "2024-05-02 02:00") & (F.col("sample_id") % 3000 == 0)
    rest = F.when(F.coalesce(late, F.lit(False)), 3).otherwise(F.pmod(F.xxhash64("sample_id"), F.lit(3)))
    return raw, [raw.where(rest == i) for i in range(4)], register


def ordered(df):
    return sorted(map(str, df.select(*SAMPLE_COLUMNS, "n_rec").collect()))


def test_equal_times_are_numbered_by_many_tasks(spark):
    """A clock that was never set gives one time to all samples; they still spread over buckets."""
    raw = spark.range(400_000).select(F.col("id").alias("sample_id"), F.lit(1).cast("long").alias("recording_id"),
                                      F.lit("2000-01-01 00:00:00.000").alias("datetime"), *[F.lit(0.0).alias(f"acc{a}") for a in "XYZ"])
    out = ingest_samples(raw)
    assert out.where("idx <> sample_id").count() == 0
    assert out.groupBy(TIME_BUCKET_COLUMN).count().agg(F.max("count")).first()[0] <= 1 << 16
