"""Window functions over groups that are too large for one task.

A regular window processes each group in a single task. Here the caller also supplies a ``bucket``
that is non-decreasing in the sort order, which splits each group into slices. The window runs
within each slice, and values needed from other slices come from a summary with one row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, min_by, row_number, struct

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within groups. Chained operations shuffle the rows only once."""

    _sliced: DataFrame
    _key: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, groups: Sequence[str], bucket: Column, *sort_keys: Column
    ) -> "Ordered":
        """Order by ascending ``sort_keys`` within ``groups``. Rows with equal keys must share a bucket."""
        # Struct comparison treats null fields as equal, so the joins below keep groups with null
        # keys and can reuse the window's partitioning.
        slice_key = struct(struct(*groups).alias("group"), bucket.alias("bucket"))
        return cls(df.withColumn(_SLICE_COLUMN, slice_key), sort_keys)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE_COLUMN)

    def _windows(self) -> tuple[WindowSpec, WindowSpec]:
        """Return the windows over the rows of a slice and over the slices of a group."""
        slice_window = Window.partitionBy(_SLICE_COLUMN).orderBy(*self._key)
        return slice_window, Window.partitionBy(f"{_SLICE_COLUMN}.group").orderBy(
            f"{_SLICE_COLUMN}.bucket"
        )

    def running_totals(self, **exprs: Column) -> "Ordered":
        """Add each expression's cumulative sum as ``<name>`` and group total as ``<name>_total``."""
        slice_window, group_window = self._windows()
        full_group_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = (
            self._sliced.groupBy(_SLICE_COLUMN)
            .agg(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
            .select(
                _SLICE_COLUMN,
                *[
                    (F.sum(n).over(group_window) - col(n)).alias(f"_{n}_before")
                    for n in exprs
                ],
                *[F.sum(n).over(full_group_window).alias(f"{n}_total") for n in exprs],
            )
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_totals = (
            self._sliced.withColumns(
                {n: F.sum(expr).over(running_window) for n, expr in exprs.items()}
            )
            .join(offsets.hint("merge"), _SLICE_COLUMN)
            .withColumns({n: col(n) + col(f"_{n}_before") for n in exprs})
            .drop(*[f"_{n}_before" for n in exprs])
        )
        return replace(self, _sliced=with_totals)

    def numbered(self, name: str) -> DataFrame:
        """Add the 1-based row number per group as ``<name>`` and the group size as ``<name>_total``."""
        return self.running_totals(**{name: lit(1)}).rows

    def looking_ahead(self, name: str, value: Column) -> "Ordered":
        """Add the lead of ``value`` within each group as ``<name>``, and an ``is_first`` flag.

        ``value`` must be non-null.
        """
        slice_window, group_window = self._windows()
        boundaries = (
            self._sliced.groupBy(_SLICE_COLUMN)
            .agg(min_by(value, struct(*self._key)).alias("opening"))
            .select(
                _SLICE_COLUMN,
                lead("opening").over(group_window).alias("_next_opening"),
                (row_number().over(group_window) == 1).alias("_opens_group"),
            )
        )
        new_columns = {
            name: coalesce(lead(value).over(slice_window), "_next_opening"),
            "is_first": col("_opens_group") & (row_number().over(slice_window) == 1),
        }
        joined = self._sliced.join(boundaries.hint("merge"), _SLICE_COLUMN).withColumns(
            new_columns
        )
        return replace(self, _sliced=joined.drop("_next_opening", "_opens_group"))
