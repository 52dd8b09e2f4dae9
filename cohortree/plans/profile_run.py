"""The profile job as a pipeline of DataFrame stages.

``run_tree`` goes from cases to profiles: build the node table (one scan of
the cases, materialised), prune it (materialised, since three later stages
read it), apply the depth filter and export the profiles.  ``generate_profiles``
wraps it with validation, the dataset version, provenance and a versioned
write of the profile table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..config import ProfileConfig
from ..operators import export as export_ops
from ..operators import prune as prune_ops
from ..operators import tree as tree_ops
from ..session import materialize
from ..sources import tables


@dataclass
class TreeRun:
    """All stages of one profile run over the same cases."""

    config: ProfileConfig
    nodes: DataFrame
    pruned: DataFrame
    filtered: DataFrame
    profiles: DataFrame


def run_tree(cases: DataFrame, config: ProfileConfig) -> TreeRun:
    """Build, prune, depth-filter and export the profiles of ``cases``."""
    config.check_schema(cases.schema)
    return run_tree_from_groups(tree_ops.group_table(cases, config), config)


def run_tree_from_groups(groups: DataFrame, config: ProfileConfig) -> TreeRun:
    """The same stages from a group table (for instance one of ``segment_group_tables``)."""
    nodes = tree_ops.build_nodes(groups, config)
    pruned = materialize(prune_ops.prune_tree(nodes, config.min_depth))
    filtered = prune_ops.filter_min_depth(pruned, config.min_depth)
    profiles = export_ops.export_profiles(filtered, config.features)
    return TreeRun(config, nodes, pruned, filtered, profiles)


def generate_profiles(cases: DataFrame, history: DataFrame | None, config: ProfileConfig,
                      dataset: str, output_root: str | None = None,
                      created_at: dt.datetime | None = None,
                      dataset_version: int | None = None) -> DataFrame:
    """The whole profile job; returns the stamped profile table.

    Settings and column types are checked before any data is read; the
    dataset version is resolved before the cases are read (from ``history``
    unless given).  With ``output_root`` the table is written as a new
    committed version there and the written version is returned, so an
    interrupted run leaves the previous profile table current.
    """
    config.check()
    config.check_schema(cases.schema)
    created_at = created_at or dt.datetime.now()
    if dataset_version is None and history is not None:
        dataset_version = tables.latest_version(history)
    run = run_tree(cases, config)
    stamped = export_ops.stamp_provenance(run.profiles, config, dataset, dataset_version, created_at)
    stamped = stamped.select(
        "profile_id", "features", "type", "size", "hit_percentage", "refusal_percentage", "hit_counts",
        *export_ops.PROVENANCE_COLUMNS,
    )
    if output_root is None:
        return stamped
    spark = cases.sparkSession
    version = tables.write_versioned(stamped, output_root, "generate_profiles")
    return tables.read_versioned(spark, output_root, version)
