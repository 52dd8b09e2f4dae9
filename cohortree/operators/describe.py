"""Descriptive statistics around a profile run: features, sources and profile texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ProfileConfig
from ..functions.render import render_value
from ..functions.stats import flag_as_int, ratio
from .tree import combination_counts


def bounded_sources(hit_sources: DataFrame, flag_columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The source rows whose flag column is one of ``flag_columns``.

    No broadcast hint: nothing bounds the rows per flag column, so adaptive
    execution decides from the measured size.
    """
    return hit_sources.where(F.col("flag_column").isin(*flag_columns))


def source_hit_totals(cases: DataFrame, hit_sources: DataFrame,
                      flag_columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Per source: the number of cases whose flag is true (NULL counts as not true).

    One global aggregate over the cases (partial per task), turned into one
    row per flag and joined to the source list.
    """
    totals = cases.agg(*[F.count_if(flag_as_int(c) == 1).alias(c) for c in flag_columns])
    long = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("flag_column"), F.col(c).cast("bigint").alias("hits")) for c in flag_columns
    ])).alias("t")).select("t.*")
    return hit_sources.join(F.broadcast(long), "flag_column", "left").select(
        "source_no", "source_code", "hits"
    )


def feature_value_stats(cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """Size, hit rate and refusal rate per rendered value of each feature, NULL a value of its own.

    Works from the combination counts, so each case is aggregated once and
    only the (much smaller) combinations are expanded K times.
    """
    counts = combination_counts(cases, config)
    types = {f.name: f.dataType for f in counts.schema.fields}
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), render_value(f, types[f]).alias("value")) for f in config.features
    ])
    exploded = counts.select(F.explode(pairs).alias("fv"), "n", "hit_sum", "hit_n", "refused_sum", "refused_n")
    return (
        exploded.groupBy(F.col("fv.feature").alias("feature"), F.col("fv.value").alias("value"))
        .agg(
            F.sum("n").cast("bigint").alias("cases"),
            F.sum("hit_sum").alias("_hs"), F.sum("hit_n").alias("_hn"),
            F.sum("refused_sum").alias("_rs"), F.sum("refused_n").alias("_rn"),
        )
        .select("feature", "value", "cases",
                ratio("_hs", "_hn").alias("hit_rate"), ratio("_rs", "_rn").alias("refusal_rate"))
    )


def profile_source_breakdown(profiles: DataFrame, hit_sources: DataFrame,
                             flag_columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Per profile and source: the profile's hits from that source and their share of its source hits.

    A NULL count stays NULL and counts as 0 in the total; the share is NULL
    when the total is 0.
    """
    total = F.aggregate(F.map_values("hit_counts"), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")))
    per_source = profiles.select(
        "profile_id",
        total.alias("_total"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("flag_column"), F.element_at("hit_counts", F.lit(c)).alias("hits"))
            for c in flag_columns
        ])).alias("s"),
    ).select("profile_id", "_total", "s.flag_column", "s.hits")
    return per_source.join(bounded_sources(hit_sources, flag_columns), "flag_column").select(
        "profile_id", "source_no", "source_code", "hits",
        F.when(F.col("_total") > 0, F.col("hits").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def profile_descriptions(profiles: DataFrame, hit_sources: DataFrame,
                         feature_names: list[str] | tuple[str, ...],
                         flag_columns: list[str] | tuple[str, ...]) -> DataFrame:
    """A readable text per profile for the officer handling a matched application.

    Example: ``risk profile (57 applications): nationality N042, purpose
    tourism, post_code P03-243. Hit rate 61.4%, refusal rate 12.3%. Reported
    by: SRC-A (Agency A) 12, SRC-C (Agency C) 3.``  Sources without hits are
    left out; NULL feature values read ``(missing)``.
    """
    names = F.array(*[F.lit(n) for n in feature_names])
    conditions = F.array_join(
        F.transform(
            F.slice(names, 1, F.size("features")),
            lambda n: F.concat(n, F.lit(" "), F.coalesce(F.element_at("features", n), F.lit("(missing)"))),
        ),
        ", ",
    )
    per_source = profiles.select(
        "profile_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("flag_column"), F.element_at("hit_counts", F.lit(c)).alias("hits"))
            for c in flag_columns
        ])).alias("s"),
    ).select("profile_id", "s.*").where(F.col("hits") > 0)
    named = per_source.join(bounded_sources(hit_sources, flag_columns), "flag_column").select(
        "profile_id",
        F.struct(
            (-F.col("hits")).alias("_order"), F.col("source_no"),
            F.concat(F.col("source_code"), F.lit(" ("), F.col("agency"), F.lit(") "), F.col("hits").cast("string")).alias("text"),
        ).alias("entry"),
    )
    reported = named.groupBy("profile_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["text"]), ", ").alias("_sources")
    )

    def pct(c: str):
        return F.concat(F.format_number(F.col(c) * 100, 1), F.lit("%"))

    return profiles.join(reported, "profile_id", "left").select(
        "profile_id",
        "type",
        "size",
        F.concat(
            F.col("type"), F.lit(" profile ("), F.col("size").cast("string"), F.lit(" applications): "),
            conditions, F.lit(". Hit rate "), F.coalesce(pct("hit_percentage"), F.lit("unknown")),
            F.lit(", refusal rate "), F.coalesce(pct("refusal_percentage"), F.lit("unknown")), F.lit(". "),
            F.when(F.col("_sources").isNull(), F.lit("No partner source reported hits."))
            .otherwise(F.concat(F.lit("Reported by: "), F.col("_sources"), F.lit("."))),
        ).alias("description"),
    )


def profile_lift(profiles: DataFrame, cases: DataFrame, config: ProfileConfig) -> DataFrame:
    """Per profile: its rates relative to the rates over all cases (1.0 = no difference).

    The overall rates come from one global aggregate over the cases (partial
    per task).  A lift is NULL when the overall rate is 0 or unknown.
    """
    overall = cases.agg(
        ratio(F.sum(flag_as_int(config.hit_col)), F.count(config.hit_col)).alias("_all_hit"),
        ratio(F.sum(flag_as_int(config.refused_col)), F.count(config.refused_col)).alias("_all_refused"),
    ).withColumn("_one", F.lit(1))
    # The overall table has exactly one row: a broadcast hash join on a constant key.
    joined = profiles.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one", "left")
    return joined.select(
        "profile_id", "type", "size", "hit_percentage", "refusal_percentage",
        F.when(F.col("_all_hit") > 0, F.col("hit_percentage") / F.col("_all_hit")).alias("hit_lift"),
        F.when(F.col("_all_refused") > 0, F.col("refusal_percentage") / F.col("_all_refused")).alias("refusal_lift"),
    )
