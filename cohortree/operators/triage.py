"""Source matching and track assignment for incoming applications.

An application is compared with the partner sources by applicant: a source
holds information on the applicant when it had reported on any application
of that applicant before this application was submitted.  The matches and
the matched profile are then combined into a weighted score and a handling
track.  When no source holds information, the profile alone decides the
track: chance is fast, inbetween regular and risk intensive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cases import DEFAULT_SOURCES, distinct_by_key


def source_matching(applications: DataFrame, reports: DataFrame,
                    sources: dict[int, str] = DEFAULT_SOURCES) -> DataFrame:
    """Per application: which sources held information on its applicant when it was submitted.

    Reports are reduced to the first report time per application and source,
    then per applicant and source, so a prolific applicant or application
    costs one row before the final join.  Reports naming unknown
    applications are ignored.  Columns: ``application_id``, ``applicant_id``,
    one flag per source and ``sources_matched``.
    """
    apps = distinct_by_key(applications.select("application_id", "applicant_id", "submitted_at"), "application_id")
    first_by_app = reports.groupBy("application_id").agg(*[
        F.min(F.when(F.col("source_no") == k, F.col("reported_at"))).alias(f"_first_{k}") for k in sources
    ])
    first_by_applicant = (
        first_by_app.join(apps.select("application_id", "applicant_id"), "application_id")
        .groupBy("applicant_id")
        .agg(*[F.min(f"_first_{k}").alias(f"_first_{k}") for k in sources])
    )
    joined = apps.join(first_by_applicant, "applicant_id", "left")
    flags = {name: F.coalesce(F.col(f"_first_{k}") <= F.col("submitted_at"), F.lit(False)) for k, name in sources.items()}
    out = joined.withColumns(flags)
    matched = sum((F.col(name).cast("int") for name in sources.values()), F.lit(0))
    return out.select("application_id", "applicant_id", *sources.values(), matched.alias("sources_matched"))


@dataclass(frozen=True)
class TrackWeights:
    """Weights of the triage score and the track bounds.

    The score is the sum of the weights of the matching sources plus the
    weight of the profile type.  With at least one matching source, a score
    below ``regular_from`` is fast, below ``intensive_from`` regular, and
    intensive from there on.
    """

    source_weights: dict[str, float] = field(default_factory=lambda: {name: 1.0 for name in DEFAULT_SOURCES.values()})
    profile_weights: dict[str, float] = field(default_factory=lambda: {"chance": -1.0, "inbetween": 0.0, "risk": 2.0})
    regular_from: float = 1.0
    intensive_from: float = 3.0


def assign_track(matched: DataFrame, source_matches: DataFrame, weights: TrackWeights = TrackWeights()) -> DataFrame:
    """Score and track per application from its profile match and its source matches.

    ``matched`` has ``application_id``, ``profile_id`` and ``profile_type``;
    ``source_matches`` is the output of ``source_matching``.
    """
    joined = matched.join(source_matches, "application_id", "left")
    source_score = sum(
        (F.when(F.coalesce(F.col(name), F.lit(False)), F.lit(w)).otherwise(F.lit(0.0))
         for name, w in weights.source_weights.items()),
        F.lit(0.0),
    )
    profile_score = F.lit(0.0)
    for t, w in weights.profile_weights.items():
        profile_score = F.when(F.col("profile_type") == t, F.lit(w)).otherwise(profile_score)
    score = source_score + profile_score
    by_profile = (
        F.when(F.col("profile_type") == "chance", F.lit("fast"))
        .when(F.col("profile_type") == "risk", F.lit("intensive"))
        .otherwise(F.lit("regular"))
    )
    by_score = (
        F.when(F.col("score") < F.lit(weights.regular_from), F.lit("fast"))
        .when(F.col("score") < F.lit(weights.intensive_from), F.lit("regular"))
        .otherwise(F.lit("intensive"))
    )
    sources_matched = F.coalesce(F.col("sources_matched"), F.lit(0))
    return (
        joined.withColumn("score", score)
        .withColumn("sources_matched", sources_matched)
        .withColumn("track", F.when(F.col("sources_matched") == 0, by_profile).otherwise(by_score))
        .select("application_id", "profile_id", "profile_type", "sources_matched", "score", "track")
    )
