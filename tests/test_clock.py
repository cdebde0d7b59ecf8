"""Clock offsets of recordings made up for this test."""

import datetime
import random

from pyspark.sql import functions as F

from tagflow.functions.expressions import SAMPLE_TIME_FORMAT, parse_sample_time

SAMPLES = "recording_id long, ts timestamp, acc_x double, acc_y double, acc_z double"
# Posture and strength of movement in g.
MOVES = {"rest": (0.0, 0.02), "walk": (0.1, 0.2), "fly": (0.3, 0.9)}


def test_sample_times_are_read_by_their_layout_alone(spark):
    # Made-up texts: usual times, and ones that a cast and the layout read differently.
    texts = ["2024-04-06 01:02:03.040", "1969-12-31 23:59:59.999", "2024-02-29 00:00:00.000", "2023-02-29 00:00:00.000", "2024-04-06 24:00:00.000",
             "2024-04-06 23:59:60.000", "0000-00-00 00:00:00.000", "0000-01-01 00:00:00.000", "0001-01-01 00:00:00.000", "2024-04-06T01:02:03.040",
             "2024-04-06 01:02:03", "2024-4-6 1:2:3.040", "2024-04-06 01:02:03.04", "2024-04-06 01:02:03.0400", " 2024-04-06 01:02:03.040",
             "2024-04-06 01:02:03.040\n", "2024-04-06 01:02:03.04 ", "2024-04-06 01:02:03.04Z", "2024-04-06 01:02:03.+01", "2024-04-06 01:02:03.0+1",
             "12024-4-06 01:02:03.040", "+2024-4-06 01:02:03.040", " 2024-4-06 01:02:03.040", "2024-04-06 1:002:03.040", "2024-04-06", "", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    read = rows.select("t", parse_sample_time("t").alias("ts"), F.try_to_timestamp("t", F.lit(SAMPLE_TIME_FORMAT)).alias("by_layout"))
    assert read.where(~F.col("ts").eqNullSafe(F.col("by_layout"))).collect() == []
    assert read.where("ts is not null").count() >= 3
    assert "cast(t" in read.select("ts")._jdf.queryExecution().optimizedPlan().toString()
