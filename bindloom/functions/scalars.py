"""General-purpose column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    date_from_unix_date,
    exp,
    floor,
    from_json,
    get,
    lit,
    raise_error,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string instead of per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def logistic(logit: ColumnOrName) -> Column:
    """Convert a logit to a probability with the sigmoid function."""
    return 1 / (1 + exp(-as_column(logit)))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Divide in double precision, returning ``default`` where ``denominator`` is 0 or null."""
    denominator = as_column(denominator)
    return when(
        denominator != 0, as_column(numerator).cast("double") / denominator
    ).otherwise(default)


def search_sorted(value: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]
    bounds_array = complex_literal(list(bounds), "array<bigint>")

    def advance(count: Column, stride: Column) -> Column:
        can_advance = get(bounds_array, count + stride - 1) <= as_column(value)
        return when(can_advance, count + stride).otherwise(count)

    return aggregate(complex_literal(strides, "array<int>"), lit(0), advance)


def one_hot(class_id: ColumnOrName, n_classes: int) -> Column:
    """One-hot encode ``class_id`` as ``n_classes`` tinyints. An out-of-range id raises an error."""
    class_id = as_column(class_id).cast("int")
    zero = lit(0).cast("tinyint")
    one = lit(1).cast("tinyint")
    encoded = concat(
        array_repeat(zero, class_id),
        array(one),
        array_repeat(zero, n_classes - 1 - class_id),
    )
    message = concat(lit("class id out of range: "), class_id.cast("string"))
    return when(~class_id.between(0, n_classes - 1), raise_error(message)).otherwise(
        encoded
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def row_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash of the columns.

    Spark's hash skips nulls, so without the null flags ('a', null) and (null, 'a') would collide.
    """
    values = [as_column(column) for column in columns]
    return xxhash64(lit(seed), *values, *[value.isNull() for value in values])
