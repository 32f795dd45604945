"""Pseudo-random numbers computed from a row's own values.

Unlike ``rand`` they don't depend on row order or partitioning, so a retried task draws the same again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftrightunsigned

from squadworth.functions.sql_text import quoted, string

SEED = 42
HASH_RANGE = 2**32


def portable_hash(purpose: str, keys: Sequence[str], seed: int = SEED) -> Column:
    """The first 32 bits of the MD5 of ``seed|purpose|key|...``, which any other tool can recompute."""
    parts = ", ".join(
        [string(f"{seed}|{purpose}"), *(f"string({quoted(key)})" for key in keys)]
    )
    return expr(f"bigint(conv(substring(md5(concat_ws('|', {parts})), 1, 8), 16, 10))")


def uniform_from_keys(keys: Sequence[str], seed: int = SEED) -> Column:
    """A double strictly between 0 and 1; finer and much cheaper than ``portable_draw``."""
    return hash_to_uniform(
        expr(f"xxhash64({int(seed)}L, {', '.join(map(quoted, keys))})")
    )


def hash_to_uniform(digest: Column) -> Column:
    """A 64-bit hash as a double strictly between 0 and 1."""
    return (shiftrightunsigned(digest, 12) + 0.5) / float(2**52)
