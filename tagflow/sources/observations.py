"""Observation intervals scored from video, in canonical form.

The observer's file is a list of closed time intervals with a behaviour
label; a later row of the file overrides an earlier one where they overlap.
File order is kept as the stored ``obs_seq``, since a shuffle would lose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.expressions import clean_label

OBSERVATION_COLUMNS = ("obs_seq", "recording_id", "behavior", "start_time", "end_time", "usable")


def canonical_observations(observations: DataFrame, recordings: DataFrame) -> DataFrame:
    """One row per observation row, renamed, cleaned and resolved to ``recordings.id``.

    ``usable`` marks intervals that can hold a sample: a known recording, an
    end time, and start not after end. Repeated rows all stay.
    """
    obs = observations.withColumnsRenamed(
        {"behaviour": "behavior", "start_dt_real": "start_time", "stop_dt_real": "end_time", "recording_id": "_ext"}
    ).withColumn("_ext", F.trim("_ext"))
    recs = recordings.select(F.col("recording_id").alias("_rext"), F.col("id").alias("recording_id"))
    joined = obs.join(recs, obs["_ext"] == recs["_rext"], "left")
    usable = (
        F.col("end_time").isNotNull()
        & F.col("start_time").isNotNull()
        & (F.col("start_time") <= F.col("end_time"))
        & F.col("recording_id").isNotNull()
    )
    return joined.select(
        "obs_seq",
        "recording_id",
        clean_label("behavior").alias("behavior"),
        "start_time",
        "end_time",
        usable.alias("usable"),
    )
