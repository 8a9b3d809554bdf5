"""Repeatable randomness from hashing a stable key.

A seeded ``rand()`` depends on how rows fall into partitions; hashing (seed, salt, key)
gives every row the same value on any cluster size and after any repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def unit_hash(key, seed: int, salt: str = "") -> Column:
    """A pseudo-random double in [0, 1) determined by (seed, salt, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), _c(key))
    return (F.shiftright(h, 11).bitwiseAND(F.lit(_MASK_53))).cast("double") / float(1 << 53)


def uniform_int(key, salt: str, low: int, high: int, seed: int) -> Column:
    """A repeatable integer uniform in [low, high], independent across salts."""
    width = int(high) - int(low) + 1
    return (F.lit(int(low)) + F.floor(unit_hash(key, seed, salt) * width)).cast("int")


def cycle_pos(key, size) -> Column:
    """1-based round-robin position: ((key - 1) mod size) + 1."""
    return (F.pmod(_c(key) - 1, size if isinstance(size, Column) else F.lit(size)) + 1)
