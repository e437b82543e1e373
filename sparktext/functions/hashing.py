"""Deterministic pseudo-random numbers from keys.

``unit_hash`` replaces ``rand`` and ``randomSplit``: its value depends only on
the key, never on partitioning or task order, so splits, folds, shuffles and
generated weights are reproducible on any cluster size and in DuckDB
(``('0x' || substr(md5(s), 1, 8))::BIGINT / 2^32``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(part) -> Column:
    return part if isinstance(part, Column) else F.lit(str(part))


def unit_hash(*parts) -> Column:
    """First 8 hex digits of md5 of the concatenated parts, over 2^32: a value in [0, 1)."""
    text = F.concat(*[_as_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def seeded_unit(seed, purpose: str, key) -> Column:
    """``unit_hash('<seed>:<purpose>:<key>')``."""
    return unit_hash(f"{seed}:{purpose}:", key)


def weight(name: str, row, col, seed: int = 1234) -> Column:
    """Generated model weight ``u('<seed>:<name>:<row>:<col>') - 0.5``."""
    return unit_hash(f"{seed}:{name}:", row, F.lit(":"), col) - F.lit(0.5)
