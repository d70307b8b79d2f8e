"""Repeatable row buckets that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(*parts: Column, sep: str = "|") -> Column:
    """First 8 hex digits of the MD5 of the parts joined by ``sep``, as an unsigned number."""
    digest = F.md5(F.concat_ws(sep, *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_bucket(*parts: Column, seed: int = 42, buckets: int = 10000) -> Column:
    """Bucket in [0, buckets) from a seeded 64-bit hash of the parts."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(buckets))
