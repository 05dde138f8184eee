"""What changed between two states of a mart, as rows that bring a copy up to date."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Doubles that differ by less than this share of the larger one are the same.
_RELATIVE = 1e-9


def _differs(before: Column, after: Column, kind: T.DataType) -> Column:
    """Null equals null and NaN equals NaN."""
    same = before.eqNullSafe(after)
    if isinstance(kind, T.DoubleType):
        near = F.abs(before - after) <= _RELATIVE * F.greatest(F.abs(before), F.abs(after))
        same = same | F.coalesce(near & ~F.isnan(before) & ~F.isnan(after), F.lit(False))
    return ~same


def changes(before: DataFrame, after: DataFrame, key: str, previous: dict[str, str]) -> DataFrame:
    """One row per key whose measures differ: the key, ``change``, earlier values and the later measures.

    ``change`` is added, changed or removed; a removed key has null measures.
    ``previous`` names the earlier values to return, by measure. Keys are not
    null and occur once in each state.
    """
    measures = [f for f in after.schema.fields if f.name != key]
    earlier = before.select(key, F.lit(True).alias("_before"), *[F.col(f.name).alias(f"_before_{f.name}") for f in measures])
    both = after.withColumn("_after", F.lit(True)).join(earlier, key, "full")
    differs = reduce(or_, [_differs(F.col(f"_before_{f.name}"), F.col(f.name), f.dataType) for f in measures])
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").when(differs, "changed")
    told = both.withColumn("change", change).where(F.col("change").isNotNull())
    return told.select(key, "change", *[F.col(f"_before_{m}").alias(name) for m, name in previous.items()], *[f.name for f in measures])


def apply_changes(state: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The later state: ``changed`` rows put over the earlier ``state``."""
    kept = state.join(changed.select(key), key, "left_anti")
    return kept.unionByName(changed.where(F.col("change") != "removed").select(state.columns))
