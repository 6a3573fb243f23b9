"""Price parsing from sellers' free-text notes, and predicates on prices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bargain_radar.rules import Currency, Rules

# The tag of a fixed-price offer, and the sentinel values for notes without a usable price.
BUYOUT_TAG = "~b/o"
UNKNOWN_CURRENCY = -1.0
NO_BUYOUT = -2.0
INVALID_AMOUNT = -3.0

# The lower of two prices is exactly one standard deviation below their mean. Without a
# tolerance, floating-point rounding would decide whether it is a bargain.
TIE_TOLERANCE = 1e-9

_AMOUNT_SPAN_REGEX = r"[0-9].*\s"
_DECIMAL_REGEX = r"\A([0-9]++\.?[0-9]*+(?:[eE][+-]?[0-9]++)?)[dDfF]?[\x00-\x20]*\z"


def is_buyout(lowercase_note: Column) -> Column:
    """Return whether a lowercased note offers its item at a fixed price."""
    return lowercase_note.contains(BUYOUT_TAG)


def parse_note_amount(note: Column | str) -> Column:
    """Parse the amount in a note. Return `INVALID_AMOUNT` on failure, or null for a null note."""
    candidate = F.regexp_extract(note, _AMOUNT_SPAN_REGEX, 0)
    number = F.nullif(F.regexp_extract(candidate, _DECIMAL_REGEX, 1), F.lit(""))
    return F.coalesce(number.cast("double"), F.when(F.isnotnull(note), INVALID_AMOUNT))


def parse_note_currency(
    lowercase_note: Column, currencies: Sequence[Currency]
) -> Column:
    """Return the first token in `currencies` that occurs anywhere in a lowercased note, or null."""
    return F.coalesce(
        *(F.when(lowercase_note.contains(c.token), c.token) for c in currencies)
    )


def convert_to_chaos(
    amount: Column, currency: Column, currencies: Sequence[Currency]
) -> Column:
    """Convert an amount to chaos, the base currency. Return null if the currency is unknown."""
    return F.coalesce(
        *(F.when(currency == c.token, amount * c.chaos / c.units) for c in currencies)
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def is_priced(price: Column) -> Column:
    """Return whether a price is non-negative and finite, and so can be included in statistics."""
    return (price >= 0) & is_finite(price)


def is_in_alert_band(price: Column, rules: Rules) -> Column:
    """Return whether a price can trigger an alert. Out-of-band prices still count in statistics."""
    return (price > rules.min_price) & (price < rules.max_price)


def is_at_most(price: Column, bound: Column) -> Column:
    """Return `price <= bound`, or false if the bound is null or NaN."""
    return F.coalesce((price <= bound) & ~F.isnan(bound), F.lit(False))


def is_cheap(
    price: Column, mean: Column, stddev: Column, sigmas: Column | float
) -> Column:
    """Return whether a price is at least `sigmas` standard deviations below the mean. Never null."""
    return is_at_most(price, mean - stddev * sigmas + TIE_TOLERANCE)


def is_deal(rules: Rules) -> Column:
    """Evaluate the alert rule on the columns `price`, `avg_price` and `std_price`."""
    price = F.col("price")
    is_below_threshold = is_cheap(
        price, F.col("avg_price"), F.col("std_price"), rules.alert_sigmas
    )
    return is_in_alert_band(price, rules) & is_below_threshold


def low_price_threshold(rules: Rules) -> Column:
    """Return the low-price threshold stored in the lookup table. Alerts do not use it."""
    return F.col("avg_price") - rules.threshold_sigmas * F.col("std_price")
