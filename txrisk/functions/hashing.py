"""Deterministic draws and ids from hashes, for generated rows.

Spark's ``rand`` depends on how rows are partitioned; a hash of a seed and a
row's own fields does not, so generated data is the same at any partition
count or cluster size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, *parts: Column, n: int) -> Column:
    """A deterministic integer in [0, n) from the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(n))


def uuid_text(*parts: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex digits) from the MD5 of the parts."""
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
