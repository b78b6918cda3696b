"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Group keys such as a segment value may be NULL and still form a group;
    Spark plans ``<=>`` as an ordinary join key, so this costs nothing extra.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") for c in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_rk_{c}")) for c in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{c}" for c in keys])
