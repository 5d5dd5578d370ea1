"""Reusable DataFrame operators."""

from cinelytics.operators.dedupe import keep_greatest
from cinelytics.operators.windows import flatten_window

__all__ = ["flatten_window", "keep_greatest"]
