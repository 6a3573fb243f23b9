"""Column expressions for item display names and purchase messages."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three grammar tags that prefix a name in the feed. Only the last quantifier is greedy;
# making the others greedy too would give the same match at twice the cost.
MARKUP_REGEX = "<<set:.+?>><<set:.+?>><<set:.+>>"

# Placeholders are column names.
PURCHASE_MESSAGE_TEMPLATE = (
    "@{account_name} Hi, I would like to buy your {clean_name} listed for {note} in {league} "
    "(stash tab {stash_name}; position: left {x}, top {y})"
)


def clean_name() -> Column:
    """Join `item_name` and `type_line` with a space and drop everything through the markup.

    Returns null if either column is null. Whitespace is not trimmed, because the result is the
    key under which price statistics are stored.
    """
    full_name = F.concat("item_name", F.lit(" "), "type_line")
    after_markup = F.regexp_extract(full_name, MARKUP_REGEX + "((?s).*)", 1)
    return F.coalesce(F.nullif(after_markup, F.lit("")), full_name)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for comparison: strip leftover tags, trim, and lowercase ASCII letters."""
    return ascii_lower(F.trim(F.regexp_replace(name, "<<set:[^>]*>>", "")))


def format_purchase_message(template: str = PURCHASE_MESSAGE_TEMPLATE) -> Column:
    """Fill the template from the row's columns. Null values are rendered as "null"."""
    parts = []
    for literal, column, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit("null")))
    return F.concat(*parts)
