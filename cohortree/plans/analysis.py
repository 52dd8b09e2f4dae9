"""Composite jobs: table upserts, case preparation, refresh, audits and comparisons.

These combine the operators with the versioned table writes of
``sources.tables``; every function takes DataFrames and locations, so the
same code runs on any catalog layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ProfileConfig
from ..functions.maps import utc_date
from ..operators import cases as case_ops
from ..operators import export as export_ops
from ..operators import matching as match_ops
from ..operators import prune as prune_ops
from ..operators import tree as tree_ops
from ..operators import triage as triage_ops
from ..session import materialize
from ..sources import tables
from .profile_run import generate_profiles, run_tree_from_groups

APPLIED_CHANGES = "applied_changes"


def upsert_decisions(applications: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Merge a batch of decision changes into the versioned application table at ``root``.

    The first merge creates the table from ``applications`` (one row per
    application).  Each merge writes a new version holding the merged rows
    and the log of applied change ids, and commits it last: a stopped merge
    leaves the previous version current, and merging the same changes again
    adds an identical version.  Returns the committed table.
    """
    spark = applications.sparkSession
    if tables.current_location(spark, root) is None:
        state = case_ops.initial_state(applications)
        applied = None
    else:
        state = tables.read_versioned(spark, root)
        applied = tables.read_versioned_part(spark, root, APPLIED_CHANGES)
    new_state, new_applied = case_ops.merge_changes(state, updates, applied)
    applied_all = new_applied if applied is None else applied.unionByName(new_applied)
    version = tables.write_versioned(new_state, root, "merge decision changes", parts={APPLIED_CHANGES: applied_all})
    return tables.read_versioned(spark, root, version)


def prepare_case_table(applications: DataFrame, updates: DataFrame, reports: DataFrame,
                       features: tuple[str, ...], start: dt.date, end: dt.date, root: str) -> DataFrame:
    """Build the case table from current decisions and partner reports and commit it as a new version."""
    current = case_ops.current_decisions(applications, updates)
    cases = case_ops.prepare_cases(current, reports, features, start, end)
    version = tables.write_versioned(cases, root, "prepare cases")
    return tables.read_versioned(cases.sparkSession, root, version)


def refresh_and_match(applications: DataFrame, updates: DataFrame, reports: DataFrame,
                      config: ProfileConfig, start: dt.date, end: dt.date, root: str) -> DataFrame:
    """Merge decisions, prepare cases, generate profiles and match the applications still open.

    Writes the merged application table, the case table, the profile table
    (with provenance) and the matches under ``root``; returns the matches.
    """
    spark = applications.sparkSession
    current = upsert_decisions(applications, updates, f"{root}/applications_current").drop("_last_change")
    cases = case_ops.prepare_cases(current, reports, config.features, start, end)
    cases_root = f"{root}/cases"
    version = tables.write_versioned(cases, cases_root, "prepare cases")
    cases = tables.read_versioned(spark, cases_root, version)
    profiles = generate_profiles(
        cases, None, config, cases_root, output_root=f"{root}/profiles", dataset_version=version,
    )
    open_apps = current.where(F.col("decision").isNull()).select("application_id", *config.features)
    matched = match_ops.match_profiles(open_apps, profiles, config.features, "application_id").select(
        "application_id", "profile_id", "profile_type"
    )
    match_version = tables.write_versioned(matched, f"{root}/matches", "match open applications")
    return tables.read_versioned(spark, f"{root}/matches", match_version)


def match_training_cases(cases: DataFrame, profiles: DataFrame, features: tuple[str, ...],
                         id_col: str = "case_id") -> DataFrame:
    """Per profile: its size and the number of training cases that match it (equal by construction)."""
    matched = match_ops.match_profiles(cases.select(id_col, *features), profiles, features, id_col)
    counts = matched.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("matched")
    )
    return profiles.select("profile_id", "size").join(counts, "profile_id", "left").select(
        "profile_id", "size", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched")
    )


def match_summary(matched: DataFrame, posts: DataFrame) -> DataFrame:
    """Applications per deciding office and profile type, with the office's region.

    ``matched`` holds one row per application with ``post_code`` and
    ``profile_type``.
    """
    counts = matched.groupBy("post_code", "profile_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications")
    )
    return counts.join(posts.select("post_code", "region"), "post_code", "left").select(
        "post_code", "profile_type", "region", "applications"
    )


def parameter_sweep(cases: DataFrame, settings: dict[str, ProfileConfig]) -> DataFrame:
    """Profiles under several settings from one scan of the cases.

    Group statistics do not depend on the thresholds, size bound or depth, so
    the group table is computed once (down to the smallest size bound), then
    numbered once per distinct size bound; each setting only relabels,
    prunes and exports.  Settings must share features and flag columns.
    """
    configs = list(settings.values())
    base = configs[0]
    for cfg in configs[1:]:
        if (cfg.features, cfg.hit_col, cfg.refused_col, cfg.source_cols) != (
                base.features, base.hit_col, base.refused_col, base.source_cols):
            raise ValueError("all settings of a sweep must share features and flag columns")
    smallest = min(cfg.min_group_size for cfg in configs)
    groups = materialize(tree_ops.size_filter(tree_ops.group_table(cases, base), smallest))
    by_size: dict[int, list[tuple[str, ProfileConfig]]] = {}
    for name, cfg in settings.items():
        by_size.setdefault(cfg.min_group_size, []).append((name, cfg))
    parts = []
    for size, members in by_size.items():
        # Settings with the same size bound share the groups, so they share ids and parents too.
        numbered = materialize(tree_ops.number_groups(tree_ops.size_filter(groups, size), base.features))
        for name, cfg in members:
            nodes = tree_ops.relabel(numbered, cfg)
            pruned = materialize(prune_ops.prune_tree(nodes, cfg.min_depth))
            filtered = prune_ops.filter_min_depth(pruned, cfg.min_depth)
            profiles = export_ops.export_profiles(filtered, cfg.features)
            parts.append(profiles.select(F.lit(name).alias("setting"), "profile_id", "features", "type", "size"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_drift(cases: DataFrame, config: ProfileConfig, before: tuple[dt.date, dt.date],
                  after: tuple[dt.date, dt.date], date_col: str = "decided_on") -> DataFrame:
    """Profiles of two windows side by side: added, removed, type changed or the same.

    Both windows' group tables come from one scan of their union.  Profiles
    are keyed by their feature values in feature order, which is equal
    exactly when the feature maps are equal.
    """
    def inside(window: tuple[dt.date, dt.date]):
        return (F.col(date_col) > F.lit(window[0])) & (F.col(date_col) <= F.lit(window[1]))

    groups = tree_ops.segment_group_tables(cases, config, {"before": inside(before), "after": inside(after)})

    def side(name: str) -> DataFrame:
        profiles = run_tree_from_groups(groups[name], config).profiles
        return profiles.select(
            export_ops.profile_path(config.features, "features").alias("_key"),
            F.col("features").alias(f"_features_{name}"),
            F.col("type").alias(f"type_{name}"),
            F.col("size").alias(f"size_{name}"),
        )

    joined = side("before").join(side("after"), "_key", "full_outer")
    change = (
        F.when(F.col("type_before").isNull(), F.lit("added"))
        .when(F.col("type_after").isNull(), F.lit("removed"))
        .when(F.col("type_before") != F.col("type_after"), F.lit("type_changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        F.coalesce("_features_after", "_features_before").alias("features"),
        "type_before", "type_after", "size_before", "size_after",
        change.alias("change"),
    )


def assign_track(applications: DataFrame, profiles: DataFrame, source_matches: DataFrame,
                 features: tuple[str, ...]) -> DataFrame:
    """Track per application from its matched profile and the sources holding information on it."""
    apps = applications.select("application_id", *features)
    matched = match_ops.match_profiles(apps, profiles, features, "application_id").select(
        "application_id", "profile_id", "profile_type"
    )
    # Copies get the same match; collapse them after matching, on narrow rows.
    return triage_ops.assign_track(case_ops.distinct_by_key(matched, "application_id"), source_matches)


def match_trend(matched: DataFrame) -> DataFrame:
    """Applications per submission month (UTC) and profile type, with the type's share of the month.

    ``matched`` holds one row per application with ``submitted_at`` and
    ``profile_type``.  The per-month totals come from the same aggregated
    rows, so the shares of a month add up to 1.
    """
    counts = matched.groupBy(
        F.trunc(utc_date("submitted_at"), "month").alias("month"), "profile_type"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("applications"))
    # At most three rows per month, so the month window is small.
    month_total = F.sum("applications").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("applications") / month_total)


def profile_stability(cases: DataFrame, config: ProfileConfig, refreshes: list[dt.date], years: int = 5,
                      date_col: str = "decided_on") -> DataFrame:
    """How each profile fares across successive refreshes, each over its own lookback window.

    All windows come from one scan of their union.  Per profile (keyed by
    its feature values): ``refreshes`` it appears in, ``label_changes`` (its
    type differs from its previous appearance), ``first_seen`` and
    ``last_seen`` refresh dates and ``last_type``.
    """
    segments = {
        day.isoformat(): (F.col(date_col) > F.lit(case_ops.years_before(day, years))) & (F.col(date_col) <= F.lit(day))
        for day in refreshes
    }
    groups = tree_ops.segment_group_tables(cases, config, segments)
    parts = [
        run_tree_from_groups(groups[day.isoformat()], config).profiles.select(
            F.lit(day).alias("as_of"),
            export_ops.profile_path(config.features, "features").alias("_key"),
            "features", "type",
        )
        for day in refreshes
    ]
    seen = parts[0]
    for p in parts[1:]:
        seen = seen.unionByName(p)
    # At most one row per refresh and profile, so each window partition is small.
    previous = F.lag("type").over(Window.partitionBy("_key").orderBy("as_of"))
    flagged = seen.withColumn("_changed", (previous.isNotNull() & (previous != F.col("type"))).cast("int"))
    return flagged.groupBy("_key").agg(
        F.max_by("features", "as_of").alias("features"),
        F.count(F.lit(1)).alias("refreshes"),
        F.sum("_changed").cast("bigint").alias("label_changes"),
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.max_by("type", "as_of").alias("last_type"),
    ).drop("_key")
