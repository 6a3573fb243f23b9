"""Validation and indexing of subscriber-supplied regex patterns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from bargain_radar.functions.linear_regex import linear_regex
from bargain_radar.functions.pattern_outline import (
    has_backtracking_risk,
    extract_required_literals,
)

_QUOTED_REGEX = r"\\Q.*?(?:\\E|\z)"
_ESCAPE_REGEX = r"\\[pPxN]\{[^}]*+\}|\\(?:x..|u....|[pPc].|0[0-7]{1,3}|.)"
_CHAR_CLASS_REGEX = r"\[\^?+\]?+(?:\\.|[^\]\\])*+\]"
_SPECIAL_GROUP_REGEX = r"\(\?(?:<?[=!]|>|<\w++>|[a-zA-Z-]*+[:)])"
_QUANTIFIER_REGEX = r"(?:[*+?]|\{[0-9,]++\})[?+]?"
_TOKEN_REGEX = f"(?s){_QUOTED_REGEX}|{_ESCAPE_REGEX}|{_CHAR_CLASS_REGEX}|{_SPECIAL_GROUP_REGEX}|{_QUANTIFIER_REGEX}|."

_BACKREFERENCE_REGEX = r"\\[1-9k]"
_LOOKAROUND_OR_ATOMIC_REGEX = r"\(\?(?:<?[=!]|>)"
_POSSESSIVE_REGEX = r"[*+?{].*\+"
_UNSUPPORTED_FLAG_REGEX = r"\(\?(?!<).*[^ims:)?-].*"
_UNSUPPORTED_TOKEN_REGEX = rf"\A(?:{_BACKREFERENCE_REGEX}|{_LOOKAROUND_OR_ATOMIC_REGEX}|{_POSSESSIVE_REGEX}|{_UNSUPPORTED_FLAG_REGEX})\z"

# The JVM treats all letters as word characters at a boundary, and lets `$` match before a
# trailing newline. Subscriber patterns use ASCII word boundaries and a strict end anchor instead.
_JVM_TOKEN_MAP = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "$": r"\z",
}
_IGNORE_CASE_FLAGS = "(?iud)"

_SEARCH_PLAN_TYPE = pa.struct(
    {"literals": pa.list_(pa.string()), "linear_regex": pa.string()}
)


def _tokenize_pattern(pattern: Column) -> Column:
    """Split a pattern into escapes, character classes, group openers, quantifiers and characters.

    Inside a character class, `[` and `&` are escaped so the JVM does not treat them as set operators.
    """

    def escape_set_operators(token: Column) -> Column:
        escaped = F.regexp_replace(
            token, r"(?s)(\A\[|\G)((?:\\.|[^\\\[&])*+)([\[&])", r"$1$2\\$3"
        )
        return F.when(
            token.rlike(r"(?s)\A\[(?:\\.|[^\\\[&])*+[\[&]"), escaped
        ).otherwise(token)

    return F.transform(
        F.regexp_extract_all(pattern, F.lit(_TOKEN_REGEX), 0), escape_set_operators
    )


def build_search_regex(pattern: Column) -> Column:
    """Convert a subscriber's pattern to a case-insensitive regex for `regexp_like`."""
    token_map = F.create_map(
        *(F.lit(text) for pair in _JVM_TOKEN_MAP.items() for text in pair)
    )
    tokens = F.transform(
        _tokenize_pattern(pattern), lambda token: F.coalesce(token_map[token], token)
    )
    return F.concat(F.lit(_IGNORE_CASE_FLAGS), F.array_join(tokens, ""))


def get_pattern_status(pattern: Column) -> Column:
    """Classify a pattern as `missing`, `invalid` or `ok`.

    A pattern is invalid if it is malformed or uses lookaround, backreferences, atomic groups or
    possessive quantifiers.
    """
    has_unsupported_token = F.exists(
        _tokenize_pattern(pattern), lambda token: token.rlike(_UNSUPPORTED_TOKEN_REGEX)
    )
    untranslated_regex = F.array_join(_tokenize_pattern(pattern), "")
    is_well_formed = _is_valid_jvm_regex(untranslated_regex) & _is_valid_jvm_regex(
        build_search_regex(pattern)
    )
    return (
        F.when(pattern.isNull(), "missing")
        .when(
            is_well_formed
            & ~has_unsupported_token
            & ~_has_dangling_quantifier(_tokenize_pattern(pattern)),
            "ok",
        )
        .otherwise("invalid")
    )


def _has_dangling_quantifier(tokens: Column) -> Column:
    """Return whether a quantifier such as `{2}` has nothing to repeat, which the JVM accepts."""

    def is_dangling(prev_token: Column, token: Column) -> Column:
        return (
            token.isNotNull() & token.startswith("{") & prev_token.rlike(r"\A[(|*+?{]")
        )

    return F.array_contains(
        F.zip_with(F.array_prepend(tokens, "|"), tokens, is_dangling), True
    )


def _is_valid_jvm_regex(regex: Column) -> Column:
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), regex
    ).isNotNull()


def fold_case(text: Column) -> Column:
    """Case-fold text so that letters that match case-insensitively compare equal."""
    # Lowercasing a dotted capital I produces a separate combining dot.
    return F.upper(F.replace(F.lower(text), F.lit("\N{COMBINING DOT ABOVE}")))


def build_search_plan(pattern: Column) -> Column:
    """Return a struct of `literals` and an optional `linear_regex` for a valid pattern.

    Every match contains one of the literals. The JVM's backtracking engine can take hours on some
    patterns, so those get a `linear_regex` for `search_with_re2`.
    """
    plan_udf = F.arrow_udf(
        _build_search_plans, "literals array<string>, linear_regex string"
    )
    return plan_udf(F.coalesce(_tokenize_pattern(pattern), F.array()))


def _build_search_plans(token_lists: pa.Array) -> pa.Array:
    plans = [
        (
            extract_required_literals(tokens),
            linear_regex(tokens) if has_backtracking_risk(tokens) else None,
        )
        for tokens in token_lists.to_pylist()
    ]
    return pa.array(plans, _SEARCH_PLAN_TYPE)


def search_with_re2(name: Column, regex: Column) -> Column:
    """Return whether a `linear_regex` matches within the name using RE2; false for a null regex."""
    return F.arrow_udf(_search_batch, "boolean")(name, regex)


def _search_batch(names: pa.Array, regexes: pa.Array) -> pa.Array:
    rows = pa.table({"regex": regexes, "row": np.arange(len(names))}).drop_null()
    rows_by_regex = rows.group_by("regex", use_threads=False).aggregate(
        [("row", "list")]
    )
    is_match = np.zeros(len(names), bool)
    for regex, indices in zip(
        rows_by_regex["regex"].to_pylist(), rows_by_regex["row_list"].to_numpy()
    ):
        is_match[indices] = pc.match_substring_regex(names.take(indices), regex)
    return pa.array(is_match)
