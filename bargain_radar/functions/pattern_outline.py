"""Static analysis of valid, tokenized regex patterns."""

import re
from collections.abc import Iterator, Sequence
from string import digits

_MAX_LITERALS = 256
_MAX_DEPTH = 100

# Each choice point can multiply the cost of a backtracking search by the input length.
_MAX_SAFE_CHOICE_POINTS = 1

_OPTIONAL_QUANTIFIER_REGEX = re.compile(r"[*?]|\{0*[,}]")
_SIMPLE_CHAR_CLASS_REGEX = re.compile(r"\[[^\\^-]+\]")
_MATCH_ALL_LITERALS = [""]


def extract_required_literals(tokens: Sequence[str]) -> list[str]:
    """Return literals such that every match contains at least one, or `[""]` if none are known."""
    if sum(map(opens_group, tokens)) > _MAX_DEPTH:
        return _MATCH_ALL_LITERALS
    return _extract_group_literals(iter(tokens))


def has_backtracking_risk(tokens: Sequence[str]) -> bool:
    """Return whether the pattern could cause excessive backtracking."""
    choice_points = depth = 0
    for prev_token, token in zip(["", *tokens], tokens):
        depth += opens_group(token) - (token == ")")
        if _is_quantifier(token) and prev_token == ")" and not token.startswith("?"):
            return True
        choice_points += _is_quantifier(token) or (token == "|" and depth > 0)
    return choice_points > _MAX_SAFE_CHOICE_POINTS


def opens_group(token: str) -> bool:
    return token.startswith("(") and not token.endswith(")")


def _is_quantifier(token: str) -> bool:
    return token[0] in "*+?{"


def _extract_group_literals(tokens: Iterator[str]) -> list[str]:
    """Consume a group's tokens and return the most selective literals of each alternative."""
    literals: list[str] = []
    parts: list[str | list[str]] = []
    for token in tokens:
        if token == ")":
            break
        if token == "|":
            literals = literals + _pick_most_selective(parts)
            parts = []
        elif _is_quantifier(token):
            parts = [
                *(parts[:-1] if _OPTIONAL_QUANTIFIER_REGEX.match(token) else parts),
                _MATCH_ALL_LITERALS,
            ]
        else:
            parts.append(
                _extract_group_literals(tokens)
                if opens_group(token)
                else _parse_atom(token)
            )
    literals = list(dict.fromkeys(literals + _pick_most_selective(parts)))
    return (
        _MATCH_ALL_LITERALS
        if "" in literals or len(literals) > _MAX_LITERALS
        else literals
    )


def _parse_atom(token: str) -> str | list[str]:
    """Return a token's literal character, the characters it can match, or `[""]` if unknown."""
    if re.fullmatch(r"[^.^$]|\\[^a-zA-Z0-9]", token):
        return token[-1]
    if token in (r"\d", "[0-9]"):
        return list(digits)
    return (
        list(token[1:-1])
        if _SIMPLE_CHAR_CLASS_REGEX.fullmatch(token)
        else _MATCH_ALL_LITERALS
    )


def _pick_most_selective(parts: list[str | list[str]]) -> list[str]:
    candidates, literal_run = [], ""
    for part in [*parts, _MATCH_ALL_LITERALS]:
        if isinstance(part, str):
            literal_run += part
        else:
            candidates = [*candidates, [literal_run], part]
            literal_run = ""
    return max(
        candidates, key=lambda literals: (min(map(len, literals)), -len(literals))
    )
