"""Which animal wore which recording, and the animals' ringing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_subject(recordings: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per recording: the animal that wore it, else the recording's own id.

    Field-sheet ids are compared after trimming surrounding spaces, case
    sensitive. When a recording was entered more than once, the latest entry
    (largest ``entry_id``) is the correction and wins.
    """
    latest = (
        deployments.select(F.trim("recording_id").alias("_ext"), "animal_id", "entry_id")
        .groupBy("_ext")
        .agg(F.max_by("animal_id", "entry_id").alias("_animal"))
    )
    recs = recordings.select(F.col("id").alias("recording_id"), F.col("recording_id").alias("external_id"))
    joined = recs.join(latest, recs["external_id"] == latest["_ext"], "left")
    return joined.select(
        "recording_id",
        "external_id",
        F.coalesce("_animal", "external_id").alias("subject_id"),
        F.col("_animal").isNotNull().alias("has_deployment"),
    )


def deployment_info(animals: DataFrame, deployments: DataFrame) -> DataFrame:
    """First ringing record (smallest ``entry_id``) of every animal that wore a recording."""
    worn = deployments.select("animal_id").distinct()
    first = (
        animals.groupBy("animal_id")
        .agg(F.min_by(F.struct("entry_id", "sex", "mass_g", "wing_mm", "capture_site", "captured_at"), "entry_id").alias("r"))
        .select("animal_id", "r.*")
    )
    return worn.join(first, "animal_id", "left").select(
        "animal_id", "entry_id", "sex", "mass_g", "wing_mm", "capture_site", "captured_at"
    )
