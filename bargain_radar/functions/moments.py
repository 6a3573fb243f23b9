"""Mergeable, numerically stable count, mean and standard deviation.

Alerts compare a price with the mean minus the standard deviation at a tolerance of 1e-9, and exact
ties are common. The naive sum-of-squares formula is too imprecise for that, so partial aggregates
are merged with the formula of Chan, Golub and LeVeque (1983). The implementation avoids squaring,
which would overflow on extreme outlier prices.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bargain_radar.functions.prices import is_finite

MOMENTS_SCHEMA = "struct<n: bigint, mean: double, deviation: double>"

# At this scale even the largest double can be squared. Scaling by a power of two is exact.
OVERFLOW_SCALE_FACTOR = 2.0**-600


def compute_without_overflow(statistic: Callable[[float], Column]) -> Column:
    """Compute a statistic that scales linearly with its inputs, rescaling them on overflow.

    `statistic` must multiply its input values by the scale factor it is given.
    """
    unscaled = statistic(1.0)
    return F.when(is_finite(unscaled), unscaled).otherwise(
        statistic(OVERFLOW_SCALE_FACTOR) / OVERFLOW_SCALE_FACTOR
    )


class Moments(NamedTuple):
    """The count, mean and population standard deviation of a set of values."""

    n: Column
    mean: Column
    deviation: Column

    @classmethod
    def of(cls, value: Column | str) -> Moments:
        """Aggregate a group's values. A constant group has an exact mean and zero deviation."""
        value = F.col(value) if isinstance(value, str) else value
        all_equal = F.min(value) == F.max(value)
        mean = compute_without_overflow(lambda scale: F.avg(value * scale))
        deviation = compute_without_overflow(lambda scale: F.stddev_pop(value * scale))
        return cls(
            F.count(value),
            F.when(all_equal, F.min(value)).otherwise(mean),
            F.when(all_equal, 0.0).otherwise(deviation),
        )

    @classmethod
    def of_count(cls, n: Column) -> Moments:
        """Create count-only moments, with the mean and standard deviation set to zero."""
        return cls(n.cast("bigint"), F.lit(0.0), F.lit(0.0))

    @classmethod
    def unpack(cls, struct: Column) -> Moments:
        """Read moments from a struct column created by `pack`."""
        return cls(*(struct[field] for field in cls._fields))

    def pack(self) -> Column:
        """Return the moments as a single struct column."""
        return F.struct(
            *(column.alias(field) for field, column in zip(self._fields, self))
        )

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of values. Null moments count as empty."""
        a, b = (Moments(*map(F.zeroifnull, side)) for side in (self, other))
        n = a.n + b.n
        weight_a, weight_b = (side.n / F.greatest(n, F.lit(1)) for side in (a, b))
        delta = b.mean - a.mean
        within_std = F.hypot(
            a.deviation * F.sqrt(weight_a), b.deviation * F.sqrt(weight_b)
        )
        return Moments(
            n,
            a.mean + delta * weight_b,
            F.hypot(within_std, delta * F.sqrt(weight_a * weight_b)),
        )

    def price_columns(self) -> list[Column]:
        """Return the moments as the columns `n`, `avg_price` and `std_price`."""
        return [
            self.n.alias("n"),
            self.mean.alias("avg_price"),
            self.deviation.alias("std_price"),
        ]


def merge_moments(packed_moments: Column) -> Column:
    """Merge an array of packed moments, such as those of a window's panes."""

    def merge_pair(acc: Column, x: Column) -> Column:
        return Moments.unpack(acc).merge(Moments.unpack(x)).pack()

    return F.aggregate(packed_moments, Moments.of_count(F.lit(0)).pack(), merge_pair)
