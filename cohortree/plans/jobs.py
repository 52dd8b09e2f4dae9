"""Ready-to-run jobs over a folder of parquet tables, with the standard settings.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame.  Jobs
that write tables (profile table, case table, matches, stream outputs) write
under ``output_root(spark, data_dir)`` in the session's shared checkpoint
folder unless ``cohortree.output.dir`` is set.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ProfileConfig
from ..functions.maps import utc_date
from ..operators import cases as case_ops
from ..operators import describe as describe_ops
from ..operators import hierarchy as tree_views
from ..operators import matching as match_ops
from ..operators import prune as prune_ops
from ..operators import tree as tree_ops
from ..operators import triage as triage_ops
from ..session import materialize, shared_dir
from ..sources import tables
from ..streaming import hits as hit_stream
from ..streaming import matching as match_stream_ops
from . import analysis
from .profile_run import generate_profiles as generate_profile_table
from .profile_run import run_tree

# Standard settings of the profile run: the seven features in split order,
# chance at hit rate <= 10% and refusal rate <= 20%, risk at hit rate >= 50%,
# groups of at least 20 cases, profiles of at least 3 features.
STANDARD_FEATURES = (
    "nationality", "purpose", "post_code", "age_band", "first_application", "previous_issued", "sex",
)
SOURCE_COLUMNS = tuple(f"src_{k}" for k in range(1, 9))
STANDARD = ProfileConfig(
    features=STANDARD_FEATURES,
    chance_max_hit_pct=10,
    chance_max_refusal_pct=20,
    risk_min_hit_pct=50,
    min_group_size=20,
    min_depth=3,
    source_cols=SOURCE_COLUMNS,
)
CASE_TABLE = "profile_cases"
TREE_COLUMNS = ["node_id", "parent_id", "depth", "path", "key", "profile_type", "total_count"]
# Five-year windows of the scheduled refresh and of case preparation.
LOOKBACK_AS_OF = dt.date(2025, 1, 1)
PREPARE_START, PREPARE_END = dt.date(2020, 7, 1), dt.date(2025, 7, 1)
DRIFT_BEFORE = (dt.date(2019, 1, 1), dt.date(2024, 1, 1))
DRIFT_AFTER = (dt.date(2020, 1, 1), dt.date(2025, 1, 1))
# Quarterly refreshes over the year up to the refresh date.
STABILITY_REFRESHES = [dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1)]


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables the jobs write, one per input folder."""
    base = spark.conf.get("cohortree.output.dir", None) or f"{shared_dir(spark)}/cohortree-tables"
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, CASE_TABLE)


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_ops.build_tree(_cases(spark, data_dir), STANDARD)


# --- tree stages -----------------------------------------------------------------

def build_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled prefix hierarchy of the case table."""
    return _nodes(spark, data_dir).select(*tree_ops.NODE_COLUMNS)


def prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every prefix group before the size filter."""
    return tree_ops.prefix_rollup(_cases(spark, data_dir), STANDARD)


def prune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned tree: nodes that are decisive or lead to one, minus the families collapsed into a uniform parent."""
    return prune_ops.prune_tree(_nodes(spark, data_dir), STANDARD.min_depth).select(*TREE_COLUMNS)


def filter_min_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned tree without leaves defined by fewer than the minimum number of features (profiles and their ancestors)."""
    return run_tree(_cases(spark, data_dir), STANDARD).filtered.select(*TREE_COLUMNS)


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profile: type, rates as fractions, size, hits per source and the defining feature values."""
    return run_tree(_cases(spark, data_dir), STANDARD).profiles


def dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case table's current version: the largest version in its history, whatever the row order."""
    return tables.dataset_version(tables.read_table(spark, data_dir, "case_table_history"))


def generate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profile job over the case table, written as a new version of the profile table."""
    history = tables.read_table(spark, data_dir, "case_table_history")
    return generate_profile_table(
        _cases(spark, data_dir), history, STANDARD, CASE_TABLE,
        output_root=f"{output_root(spark, data_dir)}/profiles",
    )


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node counts per depth at each stage: built, pruned, depth-filtered and exported profiles."""
    run = run_tree(_cases(spark, data_dir), STANDARD)
    return tree_views.tree_summary(
        {"built": run.nodes, "pruned": run.pruned, "filtered": run.filtered}, run.profiles
    )


def layer_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each group within its tree layer, from 1, in feature-value order."""
    return tree_views.layer_row_number(_nodes(spark, data_dir))


def parent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from each group to its parent group, coloured by the child's label, for drawing the tree."""
    return tree_views.parent_edges(_nodes(spark, data_dir))


def leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the built tree without kept subgroups."""
    return tree_views.leaves(_nodes(spark, data_dir))


def child_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent of a leaf: number of children, whether all are leaves, and their distinct labels."""
    return tree_views.child_summary(_nodes(spark, data_dir))


def drop_neutral_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first pruning rule alone: inbetween leaves removed until none is left (the live nodes)."""
    return prune_ops.live_nodes(_nodes(spark, data_dir)).select("node_id", "depth", "profile_type")


def collapse_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second pruning rule alone: children removed below nodes whose whole subtree shares their label."""
    nodes = _nodes(spark, data_dir)
    return prune_ops.collapse_uniform(nodes, STANDARD.min_depth).select("node_id", "depth", "profile_type")


def leaf_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes from the root down to each leaf of the pruned tree, one row per step."""
    pruned = prune_ops.prune_tree(_nodes(spark, data_dir), STANDARD.min_depth)
    return tree_views.leaf_paths(materialize(pruned))


def path_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable identifier per node from its feature names and values alone, for joining nodes across runs."""
    return tree_views.node_hashes(_nodes(spark, data_dir), STANDARD.features)


def node_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label per node with id, value, both rates and size, for drawing the tree."""
    return tree_views.node_labels(_nodes(spark, data_dir))


def node_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill colour per node by label (the root has its own), for drawing the tree."""
    return tree_views.node_colors(_nodes(spark, data_dir))


# --- case preparation --------------------------------------------------------------

def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases decided in the five years up to the refresh date (start exclusive, end inclusive)."""
    return case_ops.lookback_window(_cases(spark, data_dir), LOOKBACK_AS_OF, 5)


def profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the five years of cases up to the refresh date."""
    window = case_ops.lookback_window(_cases(spark, data_dir), LOOKBACK_AS_OF, 5)
    return run_tree(window, STANDARD).profiles.drop("node_id")


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "applications")


def post_approval_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit flags per decided application from partner reports on later events."""
    apps = case_ops.distinct_by_key(_applications(spark, data_dir), "application_id")
    decided = (
        apps.where(F.col("decision").isin(case_ops.ISSUED, case_ops.REFUSED))
        .select("application_id", "decision", utc_date("decided_at").alias("decided_on"))
    )
    reports = tables.read_table(spark, data_dir, "partner_hits")
    flagged = case_ops.post_approval_flags(decided, reports)
    return flagged.select("application_id", "decision", "hit", *SOURCE_COLUMNS)


def apply_decision_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decision change feed into the application table; returns the current decisions."""
    state = analysis.upsert_decisions(
        _applications(spark, data_dir),
        tables.read_table(spark, data_dir, "application_updates"),
        f"{output_root(spark, data_dir)}/applications_current",
    )
    return state.select("application_id", "decision", "decided_at", "changes")


def prepare_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case table from current decisions and partner reports; written as a new version."""
    return analysis.prepare_case_table(
        _applications(spark, data_dir),
        tables.read_table(spark, data_dir, "application_updates"),
        tables.read_table(spark, data_dir, "partner_hits"),
        STANDARD_FEATURES, PREPARE_START, PREPARE_END,
        f"{output_root(spark, data_dir)}/cases",
    )


def refresh_and_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw tables to labels: merge decisions, prepare cases, build profiles, match open applications."""
    return analysis.refresh_and_match(
        _applications(spark, data_dir),
        tables.read_table(spark, data_dir, "application_updates"),
        tables.read_table(spark, data_dir, "partner_hits"),
        STANDARD, PREPARE_START, PREPARE_END,
        output_root(spark, data_dir),
    )


# --- matching ----------------------------------------------------------------------

def _standard_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate_profiles(spark, data_dir)


def match_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every application (one row per application_id).

    Repeated deliveries are exact copies and get the same match, so matching
    runs map-side first and only the narrow result is shuffled to collapse them.
    """
    apps = _applications(spark, data_dir).select("application_id", *STANDARD_FEATURES)
    matched = match_ops.match_profiles(apps, _standard_profiles(spark, data_dir), STANDARD_FEATURES, "application_id")
    return case_ops.distinct_by_key(matched.select("application_id", "profile_id", "profile_type"), "application_id")


def match_profiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the application table read as a stream; returns the stream's output table.

    The profiles are a fixed version of the profile table.  Output and
    progress are kept per profile version: rerunning against the same
    version resumes where the stream stopped and adds only rows not yet
    matched, while a new profile version starts a stream of its own.
    """
    root = output_root(spark, data_dir)
    profiles_root = f"{root}/profiles"
    _standard_profiles(spark, data_dir)
    version = tables.latest_version(tables.table_history(spark, profiles_root))
    profiles = tables.read_versioned(spark, profiles_root, version)
    schema = _applications(spark, data_dir).schema
    stream = match_stream_ops.read_file_stream(spark, data_dir, schema, path_glob="applications.parquet")
    out = f"{root}/matches_stream/profiles_v{version}"
    query = match_stream_ops.match_stream(
        stream, profiles, STANDARD_FEATURES, output_path=f"{out}/data", checkpoint_path=f"{out}/_progress",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def post_approval_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a flag table current from partner reports read as a stream; returns the table.

    Each call is a run of its own (fresh table and progress); within a run a
    restart resumes from the stream's progress.
    """
    run = f"{output_root(spark, data_dir)}/hit_flags_stream/run-{uuid.uuid4().hex[:12]}"
    table = f"{run}/flags"
    schema = tables.read_table(spark, data_dir, "partner_hits").schema
    reports = match_stream_ops.read_file_stream(spark, data_dir, schema, path_glob="partner_hits.parquet")
    query = hit_stream.flag_stream(reports, _applications(spark, data_dir), table, f"{run}/_progress")
    query.awaitTermination()
    if tables.current_location(spark, table) is None:
        return spark.createDataFrame([], hit_stream.FLAG_SCHEMA)
    return tables.read_versioned(spark, table)


def match_training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of a profile run: every training case matched back, counted per profile next to its size."""
    profiles = _standard_profiles(spark, data_dir)
    return analysis.match_training_cases(_cases(spark, data_dir), profiles, STANDARD_FEATURES)


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per deciding office and profile type, from the batch matching."""
    apps = _applications(spark, data_dir).select("application_id", *STANDARD_FEATURES)
    matched = match_ops.match_profiles(apps, _standard_profiles(spark, data_dir), STANDARD_FEATURES, "application_id")
    one_each = case_ops.distinct_by_key(matched.select("application_id", "post_code", "profile_type"), "application_id")
    return analysis.match_summary(one_each, tables.read_table(spark, data_dir, "posts"))


# --- descriptive statistics ------------------------------------------------------------

def source_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with a true flag per partner source over the whole case table."""
    return describe_ops.source_hit_totals(
        _cases(spark, data_dir), tables.read_table(spark, data_dir, "hit_sources"), SOURCE_COLUMNS
    )


def feature_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and outcome rates per value of each feature, to judge feature order, cardinality and spellings."""
    return describe_ops.feature_value_stats(_cases(spark, data_dir), STANDARD)


def profile_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile and partner source: hits and their share of the profile's source hits."""
    return describe_ops.profile_source_breakdown(
        _standard_profiles(spark, data_dir), tables.read_table(spark, data_dir, "hit_sources"), SOURCE_COLUMNS
    )


def profile_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable description per profile for the officer handling a matched application."""
    profiles = run_tree(_cases(spark, data_dir), STANDARD).profiles
    return describe_ops.profile_descriptions(
        profiles, tables.read_table(spark, data_dir, "hit_sources"), STANDARD_FEATURES, SOURCE_COLUMNS
    )


def profile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's hit and refusal rates relative to the rates over all cases."""
    cases = _cases(spark, data_dir)
    return describe_ops.profile_lift(run_tree(cases, STANDARD).profiles, cases, STANDARD)


def match_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of applications per profile label, from the batch matching of all applications."""
    apps = case_ops.distinct_by_key(
        _applications(spark, data_dir).select("application_id", "submitted_at", *STANDARD_FEATURES), "application_id"
    )
    profiles = run_tree(_cases(spark, data_dir), STANDARD).profiles
    return analysis.match_trend(match_ops.match_profiles(apps, profiles, STANDARD_FEATURES, "application_id"))


# --- comparing runs ------------------------------------------------------------------

SWEEP_SETTINGS = {
    "standard": STANDARD,
    "size50": STANDARD.with_changes(min_group_size=50),
    "depth4": STANDARD.with_changes(min_depth=4),
    "deep": STANDARD.with_changes(min_group_size=60, min_depth=5),
    "strict": STANDARD.with_changes(chance_max_hit_pct=5, chance_max_refusal_pct=10, risk_min_hit_pct=40),
}


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles under five settings from one scan of the cases, to compare runs by parameter set."""
    return analysis.parameter_sweep(_cases(spark, data_dir), SWEEP_SETTINGS)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of two five-year windows side by side: added, removed, label changed or the same."""
    return analysis.profile_drift(_cases(spark, data_dir), STANDARD, DRIFT_BEFORE, DRIFT_AFTER)


def profile_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile over four quarterly refreshes: how many it survives and how often its label flips."""
    return analysis.profile_stability(_cases(spark, data_dir), STANDARD, STABILITY_REFRESHES)


# --- triage --------------------------------------------------------------------------

def source_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: which partner sources held information on its applicant when it was submitted."""
    return triage_ops.source_matching(_applications(spark, data_dir), tables.read_table(spark, data_dir, "partner_hits"))


def assign_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handling track (fast, regular, intensive) per application from its profile and source matches."""
    apps = _applications(spark, data_dir)
    profiles = run_tree(_cases(spark, data_dir), STANDARD).profiles
    sources = triage_ops.source_matching(apps, tables.read_table(spark, data_dir, "partner_hits"))
    return analysis.assign_track(apps, profiles, sources, STANDARD_FEATURES)

