"""Rule-based segment profiling on Spark: prefix statistics, labelled tree, pruning, profiles and matching."""

from .config import ProfileConfig

__all__ = ["ProfileConfig"]
