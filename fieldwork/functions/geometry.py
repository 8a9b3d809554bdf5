"""Planar geometry on integer coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def squared_distance(x1, y1, x2, y2) -> Column:
    """(x1-x2)^2 + (y1-y2)^2 in 64-bit integers: exact, and no 32-bit overflow for far-apart
    points. Null when any coordinate is null."""
    dx = _c(x1).cast("bigint") - _c(x2).cast("bigint")
    dy = _c(y1).cast("bigint") - _c(y2).cast("bigint")
    return dx * dx + dy * dy


def distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance as a double."""
    return F.hypot(_c(x1).cast("double") - _c(x2).cast("double"),
                   _c(y1).cast("double") - _c(y2).cast("double"))


def grid_cell(coord, size: float) -> Column:
    """Index of the grid cell of width ``size`` holding ``coord``. ``floor`` (not truncation)
    keeps cells equal-sized across zero, so negative coordinates work."""
    return F.floor(_c(coord).cast("double") / F.lit(float(size))).cast("bigint")
