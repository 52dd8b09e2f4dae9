"""Turning the filtered tree into the profile table and stamping provenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ProfileConfig
from ..functions.maps import features_map
from ..session import with_sequential_id
from .prune import tree_leaves

PROFILE_COLUMNS = [
    "profile_id", "node_id", "features", "type", "size",
    "hit_percentage", "refusal_percentage", "hit_counts",
]
PROVENANCE_COLUMNS = ["dcv_creation_datetime", "dcv_parameter_set", "dcv_dataset", "dcv_dataset_version"]


def export_profiles(filtered: DataFrame, feature_names: list[str] | tuple[str, ...]) -> DataFrame:
    """One record per non-root leaf of the filtered tree, numbered from 0 in node order.

    Rates become fractions again (node percentages divided by 100) and the
    path becomes a map from the first ``depth`` feature names to its values.
    The result is typed even when there are no profiles.
    """
    leaves = tree_leaves(filtered).select(
        F.col("node_id").cast("bigint").alias("node_id"),
        features_map(feature_names, "path").alias("features"),
        F.col("profile_type").alias("type"),
        F.col("total_count").cast("bigint").alias("size"),
        (F.col("hit_percentage") / F.lit(100.0)).alias("hit_percentage"),
        (F.col("refusal_percentage") / F.lit(100.0)).alias("refusal_percentage"),
        F.col("hit_counts").cast("map<string,bigint>").alias("hit_counts"),
    )
    return with_sequential_id(leaves, ["node_id"], "profile_id").select(*PROFILE_COLUMNS)


def profile_path(feature_names: list[str] | tuple[str, ...], features: str | Column = "features") -> Column:
    """The feature values of a profile as an array in feature order (NULLs kept)."""
    f = F.col(features) if isinstance(features, str) else features
    names = F.array(*[F.lit(n) for n in feature_names])
    return F.transform(F.slice(names, 1, F.size(f)), lambda n: F.element_at(f, n))


def stamp_provenance(profiles: DataFrame, config: ProfileConfig, dataset: str,
                     dataset_version: int | None, created_at: dt.datetime) -> DataFrame:
    """Add creation time, parameter set, dataset name and version to every profile row.

    ``created_at`` is the run's start time, one value for all rows.
    """
    return profiles.withColumns({
        "dcv_creation_datetime": F.lit(created_at).cast("timestamp"),
        "dcv_parameter_set": F.lit(config.parameter_json()),
        "dcv_dataset": F.lit(dataset),
        "dcv_dataset_version": F.lit(dataset_version).cast("bigint"),
    })
