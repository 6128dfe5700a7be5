"""Means that are bitwise reproducible regardless of summation order."""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
    transform,
)

# Values in the same magnitude bucket differ by a factor of at most 2**6. Expressed in units of
# 2**-54 of that magnitude, they are integers that fit in a bigint.
_MAGNITUDE_BITS = 6
_UNIT_BITS = 54


def deterministic_mean(
    df: DataFrame, keys: Sequence[str], value: Column, **extra_sums: Column
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` of a finite ``value``, and sums of ``extra_sums``.

    Floating-point sums depend on order, so equal means may not compare equal. To avoid this, values
    are bucketed by magnitude and summed as integers, then the few buckets are added smallest first.
    """
    abs_value = greatest(F.abs("_value"), lit(1e-290))
    unit = F.pow(
        2.0, floor(log2(abs_value) / _MAGNITUDE_BITS) * _MAGNITUDE_BITS - _UNIT_BITS
    )
    units = (col("_value") / col("_unit")).cast("bigint").cast("decimal(28,0)")
    sum_exprs = {"count": lit(1), **extra_sums}

    def mean_contribution(bucket: Column) -> Column:
        return (bucket["_units"] / col("count")).cast("double") * bucket["_unit"]

    return (
        df.withColumn("_value", value)
        .withColumn("_unit", unit)
        .groupBy(*keys, "_unit")
        .agg(
            F.sum(units).alias("_units"),
            *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()],
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("_unit", "_units"))).alias("_parts"),
            *[F.sum(name).alias(name) for name in sum_exprs],
        )
        .withColumn(
            "mean", aggregate(transform("_parts", mean_contribution), lit(0.0), add)
        )
        .drop("_parts")
    )
