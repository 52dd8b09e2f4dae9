"""Map-valued columns of the profile table, and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counts_map(names: list[str] | tuple[str, ...], columns: list[str] | tuple[str, ...]) -> Column:
    """Map from each name to the long value of the matching column."""
    if not names:
        return F.create_map().cast("map<string,bigint>")
    pairs = []
    for name, column in zip(names, columns):
        pairs += [F.lit(name), F.col(column).cast("bigint")]
    return F.create_map(*pairs)


def features_map(feature_names: list[str] | tuple[str, ...], path: str | Column) -> Column:
    """Map from the first ``size(path)`` feature names to the path values, NULLs kept."""
    p = F.col(path) if isinstance(path, str) else path
    names = F.array(*[F.lit(n) for n in feature_names])
    return F.map_from_arrays(F.slice(names, 1, F.size(p)), p)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
