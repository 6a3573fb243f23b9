"""Translate a valid pattern's tokens to RE2 syntax, which matches in time linear in the input."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

from bargain_radar.functions.pattern_outline import opens_group

# Longer expressions exceed RE2's size limit for compiled programs.
_MAX_REGEX_LENGTH = 1_000_000

# Code point ranges of the JVM's general, horizontal and vertical whitespace classes.
_WHITESPACE_RANGES = {
    "s": [(0x09, 0x0D), (0x20, 0x20)],
    "h": [
        *[(0x09, 0x09), (0x20, 0x20), (0xA0, 0xA0), (0x1680, 0x1680), (0x180E, 0x180E)],
        *[(0x2000, 0x200A), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)],
    ],
    "v": [(0x0A, 0x0D), (0x85, 0x85), (0x2028, 0x2029)],
}
_MAX_CODE_POINT = 0x10FFFF

# JVM regex tokens that need different syntax in RE2.
_RE2_TOKEN_MAP = {
    r"\Z": r"\z",
    r"\G": r"\A",
    r"\R": r"(?:\r\n|[\n-\r\x85\x{2028}\x{2029}])",
}

_ESCAPE_REGEX = re.compile(r"\\(u\w{4}|c.|0[0-3]?[0-7]{1,2}|.)", re.DOTALL)
_COUNTED_REPETITION_REGEX = re.compile(r"\{(\d{1,10})(?:(,)(\d{0,10}))?\}\??")


def linear_regex(tokens: Sequence[str]) -> str | None:
    """Return an equivalent case-insensitive RE2 regex, or None if there is none."""
    translated = [_translate_token(token) for token in tokens]
    return _validate_regex("".join(translated)) or _validate_regex(
        _expand_counted_repetitions(translated)
    )


def _validate_regex(expression: str | None) -> str | None:
    if expression is None:
        return None
    try:
        pc.match_substring_regex(pa.array([""]), regex := f"(?i){expression}")
    except pa.ArrowInvalid:
        return None
    return regex


def _translate_token(token: str) -> str:
    if token.startswith(r"\Q"):
        return token
    if token == "(" or token.startswith("(?<"):
        return "(?:"
    if token[0] == "\\" and token[1:].lower() in _WHITESPACE_RANGES:
        token = f"[{token}]"
    return _RE2_TOKEN_MAP.get(token) or _ESCAPE_REGEX.sub(_translate_escape, token)


def _translate_escape(escape: re.Match) -> str:
    kind, rest = escape[1][0], escape[1][1:]
    if ranges := _WHITESPACE_RANGES.get(kind.lower()):
        if kind.isupper():
            gap_starts, gap_ends = zip(*((high + 1, low - 1) for low, high in ranges))
            ranges = zip((0, *gap_starts), (*gap_ends, _MAX_CODE_POINT))
        return "".join(
            f"{_format_code_point(low)}-{_format_code_point(high)}"
            for low, high in ranges
        )
    if kind == "e":
        return _format_code_point(0x1B)
    if kind == "u" and rest:
        return rf"\x{{{rest}}}"
    if rest:
        return _format_code_point(ord(rest) ^ 0x40 if kind == "c" else int(rest, 8))
    return escape[0]


def _format_code_point(code_point: int) -> str:
    return rf"\x{{{code_point:x}}}"


def _expand_counted_repetitions(tokens: Sequence[str]) -> str | None:
    """Expand counted repetitions, since RE2 rejects nested counts whose product exceeds 1000."""
    parts: list[str] = []
    group_starts, length = [], 0
    for token in tokens:
        if parts and (match := _COUNTED_REPETITION_REGEX.fullmatch(token)):
            atom = parts.pop()
            min_count = int(match[1])
            max_count = int(match[3] or match[1])
            length += max_count * (len(atom) + 1)
            if (
                length > _MAX_REGEX_LENGTH
                or min_count > max_count
                or atom.startswith(r"\Q")
            ):
                return None
            suffix = (
                f"{atom}*"
                if match[2] and not match[3]
                else f"{atom}?" * (max_count - min_count)
            )
            parts.append(f"(?:{atom * min_count}{suffix})")
        elif token == ")" and group_starts:
            start = group_starts.pop()
            parts[start:] = ["".join(parts[start:]) + token]
        else:
            if opens_group(token):
                group_starts.append(len(parts))
            parts.append(token)
    return "".join(parts)
