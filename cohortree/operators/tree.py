"""Building the labelled prefix hierarchy (the node table).

The cases are scanned once.  They are first aggregated by all K features,
which shrinks cases to distinct feature combinations with map-side partial
aggregation (a hot key costs one row per task, not one per case).  Those
counts are then rolled up over the K feature prefixes, so the (K + 1)-fold
expansion of a rollup applies to combinations instead of cases.  Every
statistic is a sum, so the roll-up is exact; rates are derived at the end.

Node table columns: ``node_id``, ``parent_id``, ``depth``, ``path``, ``key``,
``profile_type``, ``total_count``, ``hit_count``, ``hit_percentage``,
``refusal_percentage`` (0-100) and ``hit_counts`` (hits per source column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ROOT_KEY, ProfileConfig
from ..functions.maps import counts_map
from ..functions.render import parent_path, rendered_path
from ..functions.stats import INBETWEEN, classify, flag_as_int, ratio
from ..session import materialize, with_sequential_id

NODE_COLUMNS = [
    "node_id", "parent_id", "depth", "path", "key", "profile_type", "total_count",
    "hit_count", "hit_percentage", "refusal_percentage", "hit_counts",
]


def _src_sum(i: int) -> str:
    return f"_src_{i}"


def count_columns(config: ProfileConfig) -> list[str]:
    """Names of the summed counts carried by every group."""
    return ["n", "hit_sum", "hit_n", "refused_sum", "refused_n"] + [_src_sum(i) for i in range(len(config.source_cols))]


def _count_aggs(config: ProfileConfig, condition: Column | None = None, suffix: str = "") -> list[Column]:
    """The per-group counts, over all rows or only over rows where ``condition`` holds."""
    def kept(expr: Column) -> Column:
        return expr if condition is None else F.when(condition, expr)

    aggs = [
        (F.count(F.lit(1)) if condition is None else F.count_if(condition)).alias("n"),
        F.sum(kept(flag_as_int(config.hit_col))).alias("hit_sum"),
        F.count(kept(F.col(config.hit_col))).alias("hit_n"),
        F.sum(kept(flag_as_int(config.refused_col))).alias("refused_sum"),
        F.count(kept(F.col(config.refused_col))).alias("refused_n"),
    ]
    aggs += [F.sum(kept(flag_as_int(c))).alias(_src_sum(i)) for i, c in enumerate(config.source_cols)]
    return [a.alias(name + suffix) for a, name in zip(aggs, count_columns(config))]


def combination_counts(cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """Counts per distinct combination of all K features.

    Columns: the K features (typed), ``n`` rows, ``hit_sum`` and ``hit_n``
    (true and non-NULL hit flags), ``refused_sum`` and ``refused_n``, and one
    sum per source flag.  Only the configured columns are read from the scan.
    """
    config.check_schema(cases.schema)
    return cases.groupBy(*config.features).agg(*_count_aggs(config))


def _with_empty_combination(counts: DataFrame, count_cols: list[str]) -> DataFrame:
    """Add one all-NULL combination with zero rows.

    It guarantees a grand-total row even for empty input, so the root comes
    out of the same rollup as every other group and the cases are read once.
    The groups it alone creates have zero rows and are dropped afterwards.
    """
    spark = counts.sparkSession
    # Row counts and non-NULL counts are 0, sums NULL, as for any empty group.
    zero = {c for c in count_cols if c.split("__")[0] in ("n", "hit_n", "refused_n")}
    empty = spark.range(1).select(*[
        F.lit(0).cast("bigint").alias(c) if c in zero else F.lit(None).cast(counts.schema[c].dataType).alias(c)
        for c in counts.columns
    ])
    return counts.unionByName(empty)


def _rollup(counts: DataFrame, config: ProfileConfig, count_cols: list[str]) -> DataFrame:
    """Sum ``count_cols`` over every feature prefix; adds ``depth`` and the rendered ``path``."""
    k = len(config.features)
    rolled = _with_empty_combination(counts, count_cols).rollup(*config.features).agg(
        *[F.sum(c).alias(c) for c in count_cols], F.grouping_id().alias("_gid")
    )
    return (
        rolled.withColumn("depth", (F.lit(k) - F.bit_count(F.col("_gid"))).cast("int"))
        .withColumn("path", F.slice(rendered_path(config.features, counts.schema), 1, F.col("depth")))
        .drop("_gid")
    )


def rollup_groups(counts: DataFrame, config: ProfileConfig) -> DataFrame:
    """The root and every group of every feature prefix of length 1..K, from the combination counts.

    NULL feature values are groups of their own: ``grouping_id()`` tells a
    real NULL from a rolled-up subtotal.  Returns the typed features (NULL past
    the group's depth), ``depth`` (0 for the root), the rendered ``path`` and
    the summed counts.  The root is present even for empty input.
    """
    rolled = _rollup(counts, config, count_columns(config))
    return rolled.where((F.col("depth") == 0) | (F.col("n") > 0))


def segment_group_tables(cases: DataFrame, config: ProfileConfig,
                         segments: dict[str, Column]) -> dict[str, DataFrame]:
    """Group tables of several case subsets (for example date windows) from one scan.

    Each segment is a condition on the case rows; segments may overlap.  The
    counts of every segment are aggregated side by side (conditional sums)
    and rolled up together, so overlapping windows cost one read of their
    union instead of one read each.  Each result equals ``group_table`` of
    ``cases.where(condition)``.
    """
    config.check_schema(cases.schema)
    union = None
    for condition in segments.values():
        union = condition if union is None else (union | condition)
    suffixes = {name: f"__{i}" for i, name in enumerate(segments)}
    aggs = [a for name, cond in segments.items() for a in _count_aggs(config, cond, suffixes[name])]
    counts = cases.where(union).groupBy(*config.features).agg(*aggs)
    all_cols = [c + suffixes[name] for name in segments for c in count_columns(config)]
    rolled = materialize(_rollup(counts, config, all_cols))
    return {
        name: rolled.select(
            *config.features, "depth", "path",
            *[F.col(c + suffixes[name]).alias(c) for c in count_columns(config)],
        ).where((F.col("depth") == 0) | (F.col("n") > 0))
        for name in segments
    }


def prefix_rollup(cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """Statistics of every prefix group before any size filter (no root row).

    Columns: ``path``, ``depth``, ``size``, ``hit_count``, ``hit_rate`` and
    ``refusal_rate`` (fractions, NULL without non-NULL values).
    """
    groups = rollup_groups(combination_counts(cases, config), config).where(F.col("depth") > 0)
    return groups.select(
        "path",
        "depth",
        F.col("n").alias("size"),
        F.col("hit_sum").alias("hit_count"),
        ratio("hit_sum", "hit_n").alias("hit_rate"),
        ratio("refused_sum", "refused_n").alias("refusal_rate"),
    )


def group_table(cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """The root and every prefix group with its summed counts, before the size filter."""
    return rollup_groups(combination_counts(cases, config), config)


def size_filter(groups: DataFrame, min_group_size: int) -> DataFrame:
    """The root and the groups of at least ``min_group_size`` cases."""
    return groups.where((F.col("depth") == 0) | (F.col("n") >= F.lit(min_group_size)))


def label_columns(config: ProfileConfig) -> list:
    """Key, type and statistics of a group from its summed counts.

    The root is always ``inbetween``, keyed ``all applications``, without
    rates, hit count or source counts.  Types come from the exact rates
    (sums divided by non-NULL counts), never from the scaled percentages,
    whose last bit may differ.
    """
    hit_rate = ratio("hit_sum", "hit_n")
    refusal_rate = ratio("refused_sum", "refused_n")
    is_root = F.col("depth") == 0
    hit_counts = counts_map(config.source_cols, [_src_sum(i) for i in range(len(config.source_cols))])
    return [
        F.when(is_root, F.lit(ROOT_KEY)).otherwise(F.try_element_at("path", F.col("depth"))).alias("key"),
        F.when(is_root, F.lit(INBETWEEN)).otherwise(classify(hit_rate, refusal_rate, config)).alias("profile_type"),
        F.col("n").cast("bigint").alias("total_count"),
        F.when(~is_root, F.col("hit_sum")).cast("bigint").alias("hit_count"),
        F.when(~is_root, hit_rate * F.lit(100.0)).alias("hit_percentage"),
        F.when(~is_root, refusal_rate * F.lit(100.0)).alias("refusal_percentage"),
        F.when(~is_root, hit_counts).alias("hit_counts"),
    ]


def label_groups(groups: DataFrame, config: ProfileConfig) -> DataFrame:
    """Keep the root and groups of at least ``min_group_size`` cases; add key, type and statistics."""
    return size_filter(groups, config.min_group_size).select(*config.features, "depth", "path", *label_columns(config))


def labelled_groups(cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """Root plus every prefix group of at least ``min_group_size`` cases, labelled, without ids."""
    return label_groups(group_table(cases, config), config)


def number_groups(groups: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Give groups node ids in breadth-first order and link every group to its parent.

    Ids run from 0 (the root) by depth, then by the typed feature values in
    ascending order: numbers numerically, text by code point, false before
    true, NULL first.  The parent is the group whose path is the child's path
    without its last element; a child group is never larger than its parent,
    so a size filter leaves no orphan.  The typed feature columns are
    dropped; every other column is kept.
    """
    numbered = with_sequential_id(groups, ["depth", *features], "node_id")
    numbered = numbered.drop(*features).withColumn("parent_path", parent_path("path", "depth"))
    parents = numbered.select(F.col("path").alias("parent_path"), F.col("node_id").alias("parent_id"))
    return numbered.join(parents, "parent_path", "left").drop("parent_path")


def number_nodes(groups: DataFrame, config: ProfileConfig) -> DataFrame:
    """Node table (``NODE_COLUMNS``) from labelled groups; see ``number_groups`` for the ids."""
    return number_groups(groups, config.features).select(*NODE_COLUMNS)


def relabel(numbered: DataFrame, config: ProfileConfig) -> DataFrame:
    """Node table of ``config`` from numbered, unlabelled groups that passed its size filter.

    Lets runs that share features and size bound but differ in thresholds
    share one numbering.
    """
    return numbered.select("node_id", "parent_id", "depth", "path", *label_columns(config)).select(*NODE_COLUMNS)


def build_nodes(groups: DataFrame, config: ProfileConfig) -> DataFrame:
    """The materialised node table from a group table (see ``group_table``).

    The labelled groups are materialised before numbering: the range
    partitioning behind the ids samples its input in a job of its own, which
    must read stored groups rather than aggregate the cases a second time.
    """
    labelled = materialize(label_groups(groups, config))
    return materialize(number_nodes(labelled, config))


def build_tree(cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """The materialised node table of one run (one scan of the cases)."""
    return build_nodes(group_table(cases, config), config)
