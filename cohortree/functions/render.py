"""Rendering of feature values as text keys.

Every group of the tree is identified by the text of its feature values:
strings stay as they are (case, blanks and Unicode included), integers are
written in decimal and booleans as ``True``/``False``.  NULL stays NULL, so a
missing value is its own group and never equals the text ``'NULL'``.  The same
rendering is used when matching new cases, so a case meets a profile exactly
when its rendered values equal the profile's keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType


def render_value(column: str | Column, dtype: DataType) -> Column:
    """Text key of one feature value, NULL kept."""
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(dtype, BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    return col.cast("string")


def rendered_path(features: list[str] | tuple[str, ...], schema: StructType) -> Column:
    """Array of the rendered values of all features, in feature order."""
    types = {f.name: f.dataType for f in schema.fields}
    return F.array(*[render_value(name, types[name]) for name in features])


def prefix_paths(path: str | Column, depth: str | Column) -> Column:
    """Array of the prefixes of ``path`` of length 0 to ``depth``, shortest first."""
    p = F.col(path) if isinstance(path, str) else path
    d = F.col(depth) if isinstance(depth, str) else depth
    return F.transform(F.sequence(F.lit(0), d), lambda i: F.slice(p, 1, i))


def parent_path(path: str | Column, depth: str | Column) -> Column:
    """Path of the parent group, NULL for the root."""
    p = F.col(path) if isinstance(path, str) else path
    d = F.col(depth) if isinstance(depth, str) else depth
    return F.when(d > 0, F.slice(p, 1, d - 1))
