"""Audits of the profiles against plain recounts on the small tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cohortree.operators.cases import lookback_window
from cohortree.plans import audits, jobs
from cohortree.plans.profile_run import run_tree


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_errors_add_up_for_every_combination_of_traits(spark, folder):
    rows = audits.label_errors_by_trait(spark, folder).collect()
    cases = spark.read.parquet(f"{folder}/profile_cases.parquet").where("decided_on > '2024-01-01' AND decided_on <= '2025-01-01'").collect()
    assert cases and len({(r.traits, r.nationality, r.sex, r.age_band) for r in rows}) == len(rows)
    for size in range(4):
        for traits in combinations(audits.TRAITS, size):
            own = {tuple(r[t] for t in traits): r for r in rows if r.traits == ",".join(traits)}
            groups = defaultdict(list)
            for c in cases:
                groups[tuple(c[t] for t in traits)].append(c)
            assert set(own) == set(groups)
            for key, r in own.items():
                group = groups[key]
                known = [c.hit for c in group if c.refused == 0 and c.hit is not None]
                assert (r.cases, r.clear_cases, r.hit_cases) == (len(group), known.count(False), known.count(True))
                assert r.false_risk_rate == (r.clear_risk / r.clear_cases if r.clear_cases else None)


def test_both_labels_cover_every_later_case(spark, folder):
    rows = audits.labels_without_traits(spark, folder).collect()
    later = spark.read.parquet(f"{folder}/profile_cases.parquet").where("decided_on > '2024-01-01' AND decided_on <= '2025-01-01'")
    assert sum(r.cases for r in rows) == later.count()
    assert all(r.hits <= r.issued <= r.cases for r in rows)


def test_proxy_pairs_equal_a_count_of_all_pairs(spark, folder, tmp_path):
    apps = spark.read.parquet(f"{folder}/applications.parquet").orderBy("application_id").limit(150)
    apps.write.parquet(str(tmp_path / "applications.parquet"))
    pairs = list(combinations({r.application_id: r for r in apps.collect()}.values(), 2))
    rows = audits.trait_proxies(spark, str(tmp_path)).collect()
    assert len(rows) == 24
    for r in rows:
        names = audits.PROXIES if r.proxy == "all" else [r.proxy]
        same = [(a, b) for a, b in pairs if all(a[c] == b[c] for c in names)]
        both = sum(a[r.trait] == b[r.trait] for a, b in same)
        assert (r.same_proxy, r.same_both) == (len(same), both)
        assert r.base_share == sum(a[r.trait] == b[r.trait] for a, b in pairs) / len(pairs)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _labeller(profiles):
    """Labels a case, given by its seven features in order, by looking up all its prefixes."""
    types = {tuple(p.features[f] for f in jobs.STANDARD_FEATURES[:len(p.features)]): p.type for p in profiles}

    def label(features):
        text = tuple(None if v is None else str(v) for v in features)
        return next((types[text[:d]] for d in range(1, len(text) + 1) if text[:d] in types), "inbetween")
    return label


def test_swapped_traits_equal_a_recount(spark, small):
    label = _labeller(jobs.export_profiles(spark, small).collect())
    groups = Counter(tuple(c) for c in spark.read.parquet(f"{small}/profile_cases.parquet").select(*jobs.STANDARD_FEATURES).collect())
    expected = Counter()
    for trait in audits.TRAITS:
        at = jobs.STANDARD_FEATURES.index(trait)
        values = {g[at] for g in groups}
        for group, n in groups.items():
            own = label(group)
            for value in values - {group[at]}:
                expected[trait, group[at], value, own, label((*group[:at], value, *group[at + 1:]))] += n
    rows = audits.trait_swap(spark, small).collect()
    assert {tuple(r)[:5]: r.cases for r in rows} == expected
    assert len(rows) == len(expected) and any(r.label_from != r.label_to for r in rows)


def test_scrutiny_changes_only_what_later_refreshes_learn(spark, small):
    rows = audits.scrutiny_feedback(spark, small).collect()
    table = spark.read.parquet(f"{small}/profile_cases.parquet")
    first, second, third = (dt.date(y, 1, 1) for y in (2021, 2022, 2023))
    cases = [c.asDict() for c in table.collect()]

    def labels(after, until):
        known = spark.createDataFrame([tuple(c.values()) for c in cases], table.schema)
        label = _labeller(run_tree(lookback_window(known, after, 5), jobs.STANDARD).profiles.collect())
        return {c["case_id"]: label([c[f] for f in jobs.STANDARD_FEATURES]) for c in cases if after < c["decided_on"] <= until}

    before = labels(first, second)
    for c in cases:
        if c["hit"] and c["case_id"] % 2 and before.get(c["case_id"], "risk") != "risk":
            c["hit"] = False
    for date, own in ((first, before), (second, labels(second, third))):
        year = [r for r in rows if r.refresh == date]
        assert sum(r.cases for r in year) == len(own)
        assert [sum(r[f"{k}_cases"] for r in year) for k in ("risk", "chance")] == [list(own.values()).count(k) for k in ("risk", "chance")]
    assert all(r.seen_hits <= r.hits <= r.cases for r in rows)
    assert all((r.risk_cases, r.chance_cases) == (r.risk_cases_full, r.chance_cases_full) for r in rows if r.refresh == first)


def test_scrutiny_matches_groups_of_equal_cases(spark, small, tmp_path, monkeypatch):
    """One nationality always has hits; however many cases it has, a year's are matched as one row."""
    schema = spark.read.parquet(f"{small}/profile_cases.parquet").schema
    features = ("AAA", "tourism", "P1", "18-25", True, 0, "F")
    rows = [(i, dt.date(2020 + i % 3, 6, 1), nationality, *features[1:], nationality == "AAA", 0, *[False] * 8)
            for i, nationality in enumerate(["AAA"] * 300 + ["BBB"] * 300)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/profile_cases.parquet")
    matched, match = [], audits.match_profiles
    monkeypatch.setattr(audits, "match_profiles", lambda cases, *rest: matched.append(cases.count()) or match(cases, *rest))
    monkeypatch.setattr(audits, "REFRESHES", audits.REFRESHES[:2])
    result = {(r.refresh.year, r.nationality): tuple(r)[2:] for r in audits.scrutiny_feedback(spark, str(tmp_path)).collect()}
    assert result == {(year, n): counts for year in (2021, 2022) for n, counts in {
        "AAA": (100, 100, 100, 100, 0, 100, 0), "BBB": (100, 0, 0, 0, 100, 0, 100)}.items()}
    assert matched == [2, 2, 2]
