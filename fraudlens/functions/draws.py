"""Seeded random draws that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions, so a rerun
after an executor loss or on a resized cluster could pick different rows.
These draws hash a salt and a row key instead: the same salt and key always
give the same number, on any cluster, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def uniform(salt: str, *keys) -> Column:
    """Uniform draw in [0, 1) from the first 13 hex digits of md5(salt:key...)."""
    parts = [F.lit(str(salt))]
    for k in keys:
        parts += [F.lit(":"), (F.col(k) if isinstance(k, str) else k).cast("string")]
    digest = F.md5(F.concat(*[F.coalesce(p, F.lit("\u0000")) for p in parts]))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(_SCALE)


def normal(salt: str, *keys) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform(f"{salt}/a", *keys)
    u2 = uniform(f"{salt}/b", *keys)
    return F.sqrt(-2.0 * F.log(F.lit(1.0) - u1)) * F.cos(2.0 * 3.141592653589793 * u2)
