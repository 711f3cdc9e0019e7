"""Counter-based random numbers: every draw is a pure function of its key.

Draws depend only on (seed, key), never on partitioning, task order or
retries, so a lost executor recomputes exactly the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform01(seed: int, *key: Column | str) -> Column:
    """Uniform double in the open interval (0, 1) from a 64-bit hash of seed and key."""
    cols = [F.lit(seed)] + [F.col(k) if isinstance(k, str) else k for k in key]
    return (F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, *key: Column | str) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform01(seed, *key, F.lit("u1"))
    u2 = uniform01(seed, *key, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def lognormal(seed: int, log_mean: Column, log_sd: float, *key: Column | str) -> Column:
    return F.exp(log_mean + F.lit(log_sd) * standard_normal(seed, *key))
