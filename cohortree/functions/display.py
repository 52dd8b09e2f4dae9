"""Display attributes and identifiers of tree nodes.

These columns feed a tree drawing and cross-run joins; none of them takes
part in building or pruning the tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ROOT_KEY

# Fill colours of the tree drawing, per profile type; the root has its own.
TYPE_COLORS = {"chance": "springgreen", "inbetween": "yellow", "risk": "red"}
ROOT_COLOR = "lightblue"


def type_color(profile_type: str | Column) -> Column:
    """Colour of a node or edge from the profile type."""
    t = F.col(profile_type) if isinstance(profile_type, str) else profile_type
    expr = None
    for name, color in TYPE_COLORS.items():
        expr = F.when(t == name, F.lit(color)) if expr is None else expr.when(t == name, F.lit(color))
    return expr


def node_fill_color(depth: str | Column, profile_type: str | Column) -> Column:
    """Fill colour of a node: the root's own colour, else its type's."""
    d = F.col(depth) if isinstance(depth, str) else depth
    return F.when(d == 0, F.lit(ROOT_COLOR)).otherwise(type_color(profile_type))


def fixed3(value: str | Column) -> Column:
    """Text of a double with exactly three decimals, rounded half to even from its exact binary value.

    This is what Python's ``format(x, ".3f")`` prints (1.5625 gives 1.562,
    0.0005 gives 0.001 because that double is slightly above one half of the
    last place).  Spark's ``format_number`` rounds the shortest decimal form
    instead, and ``format_string`` rounds half up, so neither fits.

    The exact product ``|x| * 1000 = p + err`` comes from Dekker's splitting
    of ``|x|`` into two halves whose products with 1000 are exact; the sign
    of ``(p - floor(p) - 0.5) + err`` then tells exactly whether the value
    lies below, above or on the rounding midpoint.  All of it is plain double
    arithmetic, so it stays inside generated code.  NULL gives ``NULL``.
    """
    x = F.col(value) if isinstance(value, str) else value
    a = F.abs(x)
    p = a * F.lit(1000.0)
    c = a * F.lit(134217729.0)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(1000.0) - p) + lo * F.lit(1000.0)
    whole = F.floor(p)
    side = ((p - whole) - F.lit(0.5)) + err
    k = (
        F.when(side > 0, whole + 1)
        .when(side < 0, whole)
        .when(whole % 2 == 0, whole)
        .otherwise(whole + 1)
    )
    text = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        (k / F.lit(1000)).cast("bigint").cast("string"), F.lit("."),
        F.lpad((k % 1000).cast("string"), 3, "0"),
    )
    return F.when(x.isNull(), F.lit("NULL")).otherwise(text)


def node_label(node_id: Column, key: Column, hit_pct: Column, refusal_pct: Column,
               total_count: Column, depth: Column) -> Column:
    """Multi-line label: id, key, blank line, both percentages and the size."""
    body = F.concat_ws(
        "\n",
        node_id.cast("string"),
        F.coalesce(key, F.lit("NULL")),
        F.lit(""),
        F.concat(F.lit("hit-percentage= "), fixed3(hit_pct), F.lit("%")),
        F.concat(F.lit("refusal-percentage= "), fixed3(refusal_pct), F.lit("%")),
        F.concat(F.lit("applications= "), F.coalesce(total_count.cast("string"), F.lit("NULL"))),
    )
    return F.when(depth == 0, F.lit(ROOT_KEY)).otherwise(body)


def path_hash(feature_names: list[str] | tuple[str, ...], path: Column, depth: Column) -> Column:
    """Stable identifier of a group from its feature names and values alone.

    SHA-256 of the JSON object that maps the first ``depth`` feature names to
    the path values; NULL is written as JSON null, so it differs from the text
    ``'NULL'``.  The same path gives the same hash in every run and setting.
    """
    names = F.array(*[F.lit(n) for n in feature_names])
    as_map = F.map_from_arrays(F.slice(names, 1, depth), path)
    return F.sha2(F.to_json(as_map), 256)
