"""Settings of a profile run and their validation.

A run is fully described by the ordered feature list, the outcome and source
flag columns, three percentage thresholds, the minimum group size and the
minimum profile depth.  The settings are checked against the case schema
before any job reads data, and they serialise to a JSON parameter set so that
profile tables produced with equal settings can be grouped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql.types import BooleanType, IntegralType, StringType, StructType

# Columns the node and profile tables add; a feature may not carry these names.
RESERVED_COLUMNS = frozenset({
    "node_id", "parent_id", "depth", "path", "parent_path", "key", "profile_type",
    "total_count", "hit_count", "hit_percentage", "refusal_percentage",
    "hit_counts", "hit_rate", "refusal_rate", "profile_id", "features",
    "type", "size",
})

# Label of the root node, which stands for all cases.
ROOT_KEY = "all applications"


@dataclass(frozen=True)
class ProfileConfig:
    """Settings of one profile run.

    Thresholds are percentages from 0 to 100; all bounds are inclusive.
    A group is ``chance`` when its hit rate is at most ``chance_max_hit_pct``
    and its refusal rate at most ``chance_max_refusal_pct``; otherwise
    ``risk`` when its hit rate is at least ``risk_min_hit_pct``; otherwise
    ``inbetween``.
    """

    features: tuple[str, ...]
    chance_max_hit_pct: float
    chance_max_refusal_pct: float
    risk_min_hit_pct: float
    min_group_size: int
    min_depth: int = 3
    hit_col: str = "hit"
    refused_col: str = "refused"
    source_cols: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        object.__setattr__(self, "source_cols", tuple(self.source_cols))
        self.check()

    def with_changes(self, **changes) -> ProfileConfig:
        return replace(self, **changes)

    def check(self) -> None:
        """Reject settings that cannot describe a run, before any data is read."""
        if not self.features:
            raise ValueError("at least one feature is required")
        names = list(self.features) + [self.hit_col, self.refused_col] + list(self.source_cols)
        seen: set[str] = set()
        for name in names:
            if not isinstance(name, str) or not name:
                raise ValueError(f"column names must be non-empty strings, got {name!r}")
            if name in seen:
                raise ValueError(f"column {name!r} is named twice in the settings")
            seen.add(name)
            if name in RESERVED_COLUMNS:
                raise ValueError(f"column name {name!r} is reserved by the node and profile tables")
        for label, value in (
            ("chance_max_hit_pct", self.chance_max_hit_pct),
            ("chance_max_refusal_pct", self.chance_max_refusal_pct),
            ("risk_min_hit_pct", self.risk_min_hit_pct),
        ):
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                raise ValueError(f"{label} must be a number, got {value!r}")
            if not 0 <= value <= 100:
                raise ValueError(f"{label} must lie between 0 and 100, got {value}")
        for label, value in (("min_group_size", self.min_group_size), ("min_depth", self.min_depth)):
            if isinstance(value, bool) or not isinstance(value, int):
                raise ValueError(f"{label} must be an integer, got {value!r}")
            if value < 1:
                raise ValueError(f"{label} must be at least 1, got {value}")

    def check_schema(self, schema: StructType) -> None:
        """Check that the case table carries every configured column with a usable type.

        Features must be strings, integers or booleans: floating point, decimal
        and date values have no stable text key and must be bucketed first.
        Flags must be booleans or integers holding 0/1.
        """
        fields = {f.name: f.dataType for f in schema.fields}
        for name in self.features:
            if name not in fields:
                raise ValueError(f"feature column {name!r} is missing from the case table")
            dtype = fields[name]
            if not isinstance(dtype, (StringType, IntegralType, BooleanType)):
                raise ValueError(
                    f"feature column {name!r} has type {dtype.simpleString()}; "
                    "only string, integer and boolean features are supported (bucket it first)"
                )
        for name in (self.hit_col, self.refused_col) + self.source_cols:
            if name not in fields:
                raise ValueError(f"flag column {name!r} is missing from the case table")
            dtype = fields[name]
            if not isinstance(dtype, (IntegralType, BooleanType)):
                raise ValueError(
                    f"flag column {name!r} has type {dtype.simpleString()}; use boolean or 0/1 integers"
                )

    def parameter_set(self) -> dict:
        """The settings that shape the result, in a JSON-ready dict."""
        return {
            "features_ordered": list(self.features),
            "chance_max_hit_percentage_threshold": self.chance_max_hit_pct,
            "chance_max_refusal_percentage_threshold": self.chance_max_refusal_pct,
            "risk_min_hit_percentage_threshold": self.risk_min_hit_pct,
            "minimal_groupsize": self.min_group_size,
            "min_depth_required": self.min_depth,
        }

    def parameter_json(self) -> str:
        return json.dumps(self.parameter_set())
