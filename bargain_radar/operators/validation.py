"""Validate rows and separate out the invalid ones with a reject reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_LISTING_COLUMNS = (
    "item_id",
    "account_name",
    "league",
    "item_name",
    "type_line",
)


def missing_column_reason(required_columns: Sequence[str]) -> Column:
    """Return `missing_<column>` for the first required column that is null, or null if none is."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in required_columns)
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without a `reject_reason`."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a `reject_reason`."""
    return validated.filter(F.col("reject_reason").isNotNull())


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    """Return listings with non-null required columns. The filters are pushed down to the file scan."""
    for name in REQUIRED_LISTING_COLUMNS:
        listings = listings.filter(F.col(name).isNotNull())
    return listings


def filter_invalid_listings(listings: DataFrame) -> DataFrame:
    """Return listings with a null required column, along with their `reject_reason`."""
    return rejected(validate_listings(listings))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add `reject_reason`, which is null for valid listings."""
    return listings.withColumn(
        "reject_reason", missing_column_reason(REQUIRED_LISTING_COLUMNS)
    )
