"""Randomness derived from keys, never from partitions or rand().

``key_hash(salt, key)`` is the first 15 hex digits of md5(salt + ':' + key),
read as an integer (60 bits, so it fits a signed long); ``key_uniform`` divides
it by 2^60 to give a value in [0, 1). Both depend only on the key, so splits,
shards and batches are the same on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_60 = float(2 ** 60)


def _text(key) -> Column:
    col = key if isinstance(key, Column) else F.col(key)
    return col.cast("string")


def key_hash(salt: str | Column, key) -> Column:
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    digest = F.md5(F.concat(salt_col, F.lit(":"), _text(key)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def key_uniform(salt: str | Column, key) -> Column:
    return key_hash(salt, key).cast("double") / F.lit(TWO_POW_60)
