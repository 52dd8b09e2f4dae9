"""Function-level interface of the profile job, with the settings as keyword arguments.

The four steps of a profile run as plain functions over DataFrames:
``build_tree`` (cases to labelled node table and parameter set),
``prune_tree``, ``filter_leaves_under_minimum_depth`` and ``export_profiles``.
Each returns a new DataFrame; nothing is modified in place and nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .config import ProfileConfig
from .operators import export as export_ops
from .operators import prune as prune_ops
from .operators import tree as tree_ops
from .session import materialize


def build_tree(df: DataFrame, features_ordered: list[str] | tuple[str, ...],
               chance_max_hit_percentage_threshold: float,
               chance_max_refusal_percentage_threshold: float,
               risk_min_hit_percentage_threshold: float,
               minimal_groupsize: int,
               hit_col: str = "hit", refused_col: str = "refused",
               source_cols: list[str] | tuple[str, ...] = (),
               min_depth_required: int = 3) -> tuple[DataFrame, dict]:
    """The labelled node table of ``df`` and the parameter set that produced it.

    Thresholds are percentages (0-100, inclusive bounds); groups smaller than
    ``minimal_groupsize`` are left out.  The parameter set also records
    ``min_depth_required``, which shapes the exported profiles.
    """
    config = ProfileConfig(
        features=tuple(features_ordered),
        chance_max_hit_pct=chance_max_hit_percentage_threshold,
        chance_max_refusal_pct=chance_max_refusal_percentage_threshold,
        risk_min_hit_pct=risk_min_hit_percentage_threshold,
        min_group_size=minimal_groupsize,
        min_depth=min_depth_required,
        hit_col=hit_col,
        refused_col=refused_col,
        source_cols=tuple(source_cols),
    )
    return tree_ops.build_tree(df, config), config.parameter_set()


def prune_tree(tree: DataFrame, min_depth_required: int = 3) -> DataFrame:
    """Drop neutral leaves and collapse uniform families (from ``min_depth_required`` on) until nothing changes."""
    return materialize(prune_ops.prune_tree(tree, min_depth_required))


def filter_leaves_under_minimum_depth(tree: DataFrame, min_depth_required: int = 3) -> DataFrame:
    """Remove leaves of a pruned tree shallower than ``min_depth_required`` and ancestors left childless."""
    return prune_ops.filter_min_depth(tree, min_depth_required)


def export_profiles(tree: DataFrame, dimensions: list[str] | tuple[str, ...]) -> DataFrame:
    """One profile row per non-root leaf: type, rates as fractions, size, hits per source, features."""
    return export_ops.export_profiles(tree, dimensions)
