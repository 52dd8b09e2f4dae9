"""Validation and serialisation of run settings."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from cohortree.config import ProfileConfig

BASE = dict(features=("a", "b"), chance_max_hit_pct=10, chance_max_refusal_pct=20, risk_min_hit_pct=50,
            min_group_size=20, min_depth=3, source_cols=("s1", "s2"))


def config(**changes) -> ProfileConfig:
    settings = dict(BASE)
    settings.update(changes)
    return ProfileConfig(**settings)


@pytest.mark.parametrize("changes", [
    dict(features=()),
    dict(features=("a", "")),
    dict(features=("a", "hit")),
    dict(source_cols=("s1", "a")),
    dict(features=("a", "path")),
    dict(chance_max_hit_pct=-0.1),
    dict(risk_min_hit_pct=100.5),
    dict(chance_max_refusal_pct="20"),
    dict(chance_max_hit_pct=True),
    dict(min_group_size=0),
    dict(min_group_size=2.5),
    dict(min_depth=0),
    dict(min_depth=False),
])
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        config(**changes)


def test_bounds_are_accepted():
    config(chance_max_hit_pct=0, chance_max_refusal_pct=100, risk_min_hit_pct=0.5, min_group_size=1, min_depth=1)


def _schema(**types):
    return StructType([StructField(name, t) for name, t in types.items()])


@pytest.mark.parametrize("feature_type", [StringType(), IntegerType(), LongType(), BooleanType()])
def test_usable_feature_types(feature_type):
    config().check_schema(_schema(a=feature_type, b=StringType(), hit=BooleanType(), refused=IntegerType(),
                                  s1=BooleanType(), s2=IntegerType()))


@pytest.mark.parametrize("feature_type", [DoubleType(), DecimalType(10, 2), DateType()])
def test_unusable_feature_types(feature_type):
    with pytest.raises(ValueError, match="bucket"):
        config().check_schema(_schema(a=feature_type, b=StringType(), hit=BooleanType(), refused=IntegerType(),
                                      s1=BooleanType(), s2=BooleanType()))


def test_flags_must_be_boolean_or_integer_and_present():
    good = dict(a=StringType(), b=StringType(), hit=BooleanType(), refused=IntegerType(), s1=BooleanType())
    with pytest.raises(ValueError, match="missing"):
        config().check_schema(_schema(**good))
    with pytest.raises(ValueError, match="flag column"):
        config().check_schema(_schema(**good, s2=StringType()))


def test_parameter_set_lists_every_setting_that_shapes_the_result():
    params = json.loads(config().parameter_json())
    assert params == {
        "features_ordered": ["a", "b"],
        "chance_max_hit_percentage_threshold": 10,
        "chance_max_refusal_percentage_threshold": 20,
        "risk_min_hit_percentage_threshold": 50,
        "minimal_groupsize": 20,
        "min_depth_required": 3,
    }


def test_lookback_start_keeps_the_calendar_day():
    import datetime as dt

    from cohortree.operators.cases import as_date, years_before
    assert years_before(dt.date(2025, 1, 1), 5) == dt.date(2020, 1, 1)
    assert years_before(dt.date(2024, 2, 29), 5) == dt.date(2019, 2, 28)
    assert years_before(dt.date(2024, 2, 29), 4) == dt.date(2020, 2, 29)
    assert as_date("2001-08-01") == dt.date(2001, 8, 1)
