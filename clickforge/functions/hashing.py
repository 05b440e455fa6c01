"""Stable, row-determined randomness and hashing.

Every draw is a function of the row: ``u = (h + 0.5) / 2**52`` where ``h`` is the
integer value of the first 13 hex digits of the MD5 of ``seed|tag|key...``. The result
does not depend on partitioning, row order or the process, unlike a salted hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickforge.config import SEED

TWO_POW_52 = float(2 ** 52)


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def digest52(tag: str, *keys, seed: int = SEED) -> Column:
    """Integer value (52 bits) of the first 13 hex digits of md5('seed|tag|k1|k2...')."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform(tag: str, *keys, seed: int = SEED) -> Column:
    """A number in (0, 1) fixed by the seed, a tag and the key columns."""
    return (digest52(tag, *keys, seed=seed).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def hash_bucket(col, buckets: int = 1000, tag: str = "hash", seed: int = SEED) -> Column:
    """Stable bucket in 0..buckets-1 of a value's decimal text."""
    return F.pmod(digest52(tag, col, seed=seed), F.lit(buckets))
