"""Reproducible pseudo-random draws derived from a key.

A draw is a pure function of (seed, key, salt), so it is the same under any
partitioning, order or retry, unlike ``rand(seed)`` whose values depend on
how rows fall into partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamperscope.functions.columns import col

TWO_POW_32 = float(2 ** 32)


def uniform(key: str | Column, salt: str, seed: int = 42) -> Column:
    """Uniform draw in (0, 1).

    u = (H + 0.5) / 2^32 where H is the integer value of the first eight hex
    digits of md5 of the UTF-8 text ``"<seed>:<key>:<salt>"``.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key), F.lit(f":{salt}"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32)


def gaussian(key: str | Column, salt: str, seed: int = 42) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(key, salt + "1", seed)
    u2 = uniform(key, salt + "2", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
