"""Column expressions: rendering, statistics, labels, maps and dates."""

from .display import fixed3, node_fill_color, node_label, path_hash, type_color
from .maps import counts_map, features_map, utc_date
from .render import parent_path, prefix_paths, render_value, rendered_path
from .stats import CHANCE, INBETWEEN, RISK, classify, flag_as_int, is_decisive, ratio

__all__ = [
    "CHANCE", "INBETWEEN", "RISK", "classify", "counts_map", "features_map", "fixed3",
    "flag_as_int", "is_decisive", "node_fill_color", "node_label", "parent_path", "path_hash",
    "prefix_paths", "ratio", "render_value", "rendered_path", "type_color", "utc_date",
]
