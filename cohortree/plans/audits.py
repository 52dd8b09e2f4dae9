"""Audits of the profiles: who gets which label, who bears its errors, and what personal traits have to do with it."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cases import date_window, distinct_by_key, lookback_window, years_before
from ..operators.export import profile_path
from ..operators.matching import match_profiles
from ..operators.tree import combination_counts, count_columns, rollup_groups, size_filter
from ..functions.render import rendered_path
from ..functions.stats import INBETWEEN
from ..session import materialize
from ..sources.tables import read_table
from .jobs import CASE_TABLE, STANDARD
from .profile_run import run_tree, run_tree_from_groups

TRAITS = ("nationality", "sex", "age_band")
PROXIES = ("purpose", "post_code", "first_application", "previous_issued", "residence_country", "occupation", "travel_doc_type")
# Profiles come from the five years up to the first date and are tested on the year after it.
PROFILES_AS_OF, TESTED_UNTIL = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
# Yearly refreshes of the scrutiny simulation.
REFRESHES = tuple(dt.date(year, 1, 1) for year in range(2021, 2026))


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _labelled(cases: DataFrame, tested: DataFrame, features: tuple[str, ...], label: str) -> DataFrame:
    """``tested`` with the ``label`` it gets from profiles made of ``features`` over the five years of ``cases`` up to ``PROFILES_AS_OF``."""
    profiles = run_tree(lookback_window(cases, PROFILES_AS_OF, 5), replace(STANDARD, features=features)).profiles
    return match_profiles(tested, materialize(profiles), features, "case_id").withColumnRenamed("profile_type", label).drop("profile_id")


def _tested(cases: DataFrame) -> DataFrame:
    return date_window(cases, "decided_on", PROFILES_AS_OF, TESTED_UNTIL)


def label_errors_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and their errors on later cases, for every combination of nationality, sex and age band.

    An error is a risk label on a case without a hit or a chance label on one with a hit.
    Refused cases and those without a known outcome count for the labels only.
    """
    cases = read_table(spark, data_dir, CASE_TABLE)
    label, known = F.col("label"), F.col("refused") == 0
    clear, hit = known & ~F.col("hit"), known & F.col("hit")
    groups = _labelled(cases, _tested(cases), STANDARD.features, "label").cube(*TRAITS).agg(
        F.concat_ws(",", *[F.when(F.grouping(t) == 0, F.lit(t)) for t in TRAITS]).alias("traits"),
        F.count("*").alias("cases"), _count(label == "risk").alias("risk_cases"), _count(label == "chance").alias("chance_cases"),
        _count(clear).alias("clear_cases"), _count(clear & (label == "risk")).alias("clear_risk"),
        _count(hit).alias("hit_cases"), _count(hit & (label == "chance")).alias("hit_chance"),
    )
    return groups.select(
        "traits", *TRAITS, "cases", "risk_cases", "chance_cases", "clear_cases", "clear_risk", "hit_cases", "hit_chance",
        F.try_divide("clear_risk", "clear_cases").alias("false_risk_rate"), F.try_divide("hit_chance", "hit_cases").alias("false_chance_rate"))


def labels_without_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of later cases from profiles with and without personal traits, and their outcomes, by nationality."""
    cases = read_table(spark, data_dir, CASE_TABLE)
    both = _labelled(cases, _tested(cases), STANDARD.features, "label_with")
    both = _labelled(cases, both, tuple(f for f in STANDARD.features if f not in TRAITS), "label_without")
    issued = (F.col("refused") == 0) & F.col("hit").isNotNull()
    return both.groupBy("nationality", "label_with", "label_without").agg(
        F.count("*").alias("cases"), _count(issued).alias("issued"), _count(issued & F.col("hit")).alias("hits"))


def trait_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far other application data give away personal traits.

    Compares the share of equal trait values among pairs of applications that agree in a
    proxy with the share among all pairs.  Pairs are counted from group sizes, never formed.
    """
    apps = distinct_by_key(read_table(spark, data_dir, "applications").select("application_id", *TRAITS, *PROXIES), "application_id")
    columns = {p: [p] for p in PROXIES} | {"all": list(PROXIES)}
    values = [F.struct(F.lit(t).alias("trait"), F.lit(p).alias("proxy"), F.col(t).alias("trait_value"),
                       F.array(*[F.col(c).cast("string") for c in columns[p]]).alias("proxy_value")) for t, p in product(TRAITS, columns)]
    groups = materialize(apps.select(F.inline(F.array(*values))).groupBy("trait", "proxy", "trait_value", "proxy_value").agg(F.count("*").alias("n")))

    out = spark.createDataFrame(list(product(TRAITS, columns)), "trait string, proxy string")
    for name, same in {"same_proxy": ["proxy_value"], "same_both": ["trait_value", "proxy_value"], "same_trait": ["trait_value"], "pairs": []}.items():
        sizes = groups.groupBy("trait", "proxy", *same).agg(F.sum("n").alias("n"))
        pairs = sizes.groupBy("trait", "proxy").agg(F.expr("sum(n * (n - 1) div 2)").alias(name))
        out = out.join(pairs, ["trait", "proxy"], "left").fillna(0, [name])
    return out.select("trait", "proxy", "same_proxy", "same_both", F.try_divide("same_both", "same_proxy").alias("match_share"),
                      F.try_divide("same_trait", "pairs").alias("base_share"))


def trait_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cases would get another label if only one personal trait of the applicant were different.

    Gives every pair of values of a trait with the cases' labels before and after the
    swap.  Swapped cases are never formed: a profile that looks at the trait applies after
    the swap to all groups of cases that share its other features.
    """
    names = STANDARD.features
    cases = read_table(spark, data_dir, CASE_TABLE)
    profiles = materialize(run_tree(cases, STANDARD).profiles)
    own = match_profiles(cases.select("case_id", *names), profiles, names, "case_id")
    groups = own.groupBy(rendered_path(names, cases.schema).alias("path"), "profile_id", F.col("profile_type").alias("label_from")).agg(F.count("*").alias("n"))
    depths = profiles.select("profile_id", F.size("features").alias("depth"))
    groups = materialize(groups.join(depths, "profile_id", "left").drop("profile_id"))
    keyed = profiles.select(profile_path(names, "features").alias("path"), F.col("type").alias("label_to"))

    moved, settled, values = [], [], []
    for trait in TRAITS:
        at = names.index(trait)
        value = F.get("path", F.lit(at))
        without = lambda length: F.concat(F.slice("path", 1, at), F.slice("path", at + 2, length - at - 1))
        cut = groups.select(value.alias("value_from"), "label_from", "path", "n", F.explode(F.sequence(F.lit(at + 1), F.lit(len(names)))).alias("length"))
        cut = cut.groupBy("value_from", "label_from", "length", without(F.col("length")).alias("others")).agg(F.sum("n").alias("n"))
        asking = keyed.where(F.size("path") > at).select(
            value.alias("value_to"), "label_to", F.size("path").alias("length"), without(F.size("path")).alias("others"))
        moved.append(cut.join(asking, ["length", "others"]).groupBy("value_from", "value_to", "label_from", "label_to").agg(
            F.sum("n").alias("n")).withColumn("trait", F.lit(trait)))
        # Profiles that end before the trait keep their cases; all others start from no profile.
        kept = F.when(F.col("depth") <= at, F.col("label_from")).otherwise(INBETWEEN)
        settled.append(groups.groupBy(F.lit(trait).alias("trait"), value.alias("value_from"), "label_from", kept.alias("label_to")).agg(F.sum("n").alias("n")))
        values.append(groups.select(F.lit(trait).alias("trait"), value.alias("value_to")).distinct())

    key = ["trait", "value_from", "value_to", "label_from", "label_to"]
    moved, settled, values = (reduce(DataFrame.unionByName, parts) for parts in (moved, settled, values))
    moved = moved.select(*key[:4], F.inline(F.array(
        F.struct("label_to", "n"), F.struct(F.lit(INBETWEEN).alias("label_to"), (-F.col("n")).alias("n")))))
    # The result has a row for every pair of a trait's values, so they are paired here.
    every = settled.join(values, "trait").select(*key, "n")
    return every.union(moved.select(*key, "n")).where(~F.col("value_from").eqNullSafe(F.col("value_to"))).groupBy(*key).agg(
        F.sum("n").alias("cases")).where("cases > 0")


def scrutiny_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closer examination of risk-labelled applicants feeds back into later labels, by nationality.

    Simulates yearly refreshes.  All hits of risk-labelled cases come to light, but of the
    other cases only those with an even id; later refreshes learn from what came to light.
    The ``_full`` columns count the labels had every hit been seen.

    Cases that share their features and year share their labels, so the cases are read
    once and the refreshes work on counts of such groups.
    """
    names = STANDARD.features
    # Hits that only a closer look reveals are counted like those of one more source.
    counted = replace(STANDARD, source_cols=(*STANDARD.source_cols, "hidden"))
    hidden = count_columns(counted)[-1]
    cases = date_window(read_table(spark, data_dir, CASE_TABLE), "decided_on", years_before(REFRESHES[0], 5), years_before(REFRESHES[-1], -1))
    cases = cases.withColumns({
        "year": F.year(F.date_sub("decided_on", 1)),  # from one refresh, exclusive, to the next
        "hidden": F.col("hit") & (F.col("case_id") % 2 != 0)})
    groups = combination_counts(cases, replace(counted, features=(*names, "year")))
    groups = materialize(groups.withColumns({hidden: F.coalesce(hidden, F.lit(0)), "group_id": F.monotonically_increasing_id()}))

    def labelled(tested: DataFrame, known: DataFrame, label: str) -> DataFrame:
        profiles = materialize(run_tree_from_groups(known, STANDARD).profiles)
        # Planning time grows steeply with the number of joins, so each matching is a plan of its own.
        return materialize(match_profiles(tested, profiles, names, "group_id").withColumnRenamed("profile_type", label).drop("profile_id"))

    # In ``seen``, the hidden hits are those that stayed so.
    seen, years = groups.where(F.col("year") < REFRESHES[0].year).withColumn(hidden, F.lit(0).cast("long")), []
    for date in REFRESHES:
        window = seen.where(F.col("year").between(date.year - 5, date.year - 1)).drop("year", "group_id")
        known = materialize(size_filter(rollup_groups(window, counted), STANDARD.min_group_size))
        tested = labelled(groups.where(F.col("year") == date.year), known, "label_full")
        if years:
            tested = labelled(tested, known.withColumn("hit_sum", F.col("hit_sum") - F.col(hidden)), "label")
        else:
            tested = tested.withColumn("label", F.col("label_full"))
        tested = materialize(tested.withColumn(hidden, F.when(F.col("label") == "risk", 0).otherwise(F.col(hidden))))
        total = lambda n, condition=F.lit(True): F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
        years.append(tested.groupBy(F.lit(date).alias("refresh"), "nationality").agg(
            total(F.col("n")).alias("cases"), total(F.col("hit_sum")).alias("hits"), total(F.col("hit_sum") - F.col(hidden)).alias("seen_hits"),
            *[total(F.col("n"), F.col(label) == kind).alias(f"{kind}_cases{end}")
              for label, end in (("label", ""), ("label_full", "_full")) for kind in ("risk", "chance")]))
        seen = seen.unionByName(tested.select(groups.columns))
    return reduce(DataFrame.unionByName, years)
