"""Deterministic pseudorandom numbers derived by hashing row values.

Unlike ``rand()``, the results are unaffected by partitioning, row order and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column

_MANTISSA_BITS = 53


def deterministic_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) determined only by ``key``, ``seed`` and ``salt``.

    Different salts produce independent draws.
    """
    hash_value = F.xxhash64(as_column(key), F.lit(f"{salt}:{seed}"))
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
