"""Outcome statistics and the labelling rule of a group.

Rates are built from summed counts, never by averaging averages: a hit rate is
true hits over non-NULL hit values, so it stays exact when partial sums are
rolled up from finer groups.  Thresholds are percentages and are compared as
``threshold / 100`` in double precision, with inclusive bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ProfileConfig

CHANCE = "chance"
RISK = "risk"
INBETWEEN = "inbetween"


def flag_as_int(column: str) -> Column:
    """0/1 integer of a boolean or integer flag, NULL kept."""
    return F.col(column).cast("int")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def classify(hit_rate: Column, refusal_rate: Column, config: ProfileConfig) -> Column:
    """Profile type of a group from its two rates; the first matching rule wins.

    A NULL rate makes its comparison fail, so a group without hit values is
    ``inbetween`` and a group without refusal values can still be ``risk``.
    """
    chance_hit = config.chance_max_hit_pct / 100
    chance_refusal = config.chance_max_refusal_pct / 100
    risk_hit = config.risk_min_hit_pct / 100
    return (
        F.when((hit_rate <= F.lit(chance_hit)) & (refusal_rate <= F.lit(chance_refusal)), F.lit(CHANCE))
        .when(hit_rate >= F.lit(risk_hit), F.lit(RISK))
        .otherwise(F.lit(INBETWEEN))
    )


def is_decisive(profile_type: str | Column) -> Column:
    """True for ``chance`` and ``risk``, the labels that make a profile."""
    t = F.col(profile_type) if isinstance(profile_type, str) else profile_type
    return t.isin(CHANCE, RISK)
