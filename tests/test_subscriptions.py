import re
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.functions import patterns
from bargain_radar.operators.subscriptions import SubscriptionIndex, with_status
from bargain_radar.sources.scratch import materialize_measuring
from bargain_radar.streaming.alerts import alert_on_listings, alert_table
from bargain_radar.streaming.job import StreamJob
from tests.builders import (
    at_minute,
    make_string_df,
    make_df,
    make_listing,
    subscriptions,
)
from tests.comparison import values

VALID_PATTERNS = [
    *(
        "",
        " ",
        "bow",
        "^a.*z$",
        "a|b|",
        "(?:ab)+?",
        "a{2,3}?",
        r"\bbow\b",
        r"\d\s\w",
        "[^a-c]",
    ),
    *(
        r"\(?=x\)",
        "[(?=]",
        r"a\++",
        r"\\1",
        "[*+]+",
        "[]a]",
        "(?i)bow",
        r"\p{L}+",
        "a}+",
    ),
    *("[[]", "[a[]", "[a&&b]", "(?<kind>bow)", ".*" * 9 + r"\d"),
]
INVALID_PATTERNS = [
    *("(", "a)", "[a-", "[z-a]", "a\\", "*a", "a**", "a{3,2}"),
    *("{2}a", "a|{2}", "({1,2}a)", "a{2}{3}", "a*{2}"),
    *("a(?=b)", "a(?!b)", "(?<=a)b", "(?<!a)b", r"(a)\1", r"(?<n>a)\k<n>"),
    *("(?>a)", "a*+", "a++", "a?+", "a{2}+", "(?x)a b"),
]


def match_patterns(spark, regexes, names, **options) -> set[tuple[str, str]]:
    subscriptions_df = make_df(
        spark, subscriptions(*regexes), schemas.SUBSCRIPTIONS_SCHEMA
    )
    matches_df = SubscriptionIndex(subscriptions_df, **options).match(
        make_string_df(spark, "clean_name", names)
    )
    pairs = values(matches_df, "sub_id", "clean_name")
    assert len(pairs) == len(set(pairs))
    return {(regexes[sub_id], name) for sub_id, name in pairs}


def test_pattern_validation_status(spark):
    expected = (
        {None: "missing"}
        | dict.fromkeys(VALID_PATTERNS, "ok")
        | dict.fromkeys(INVALID_PATTERNS, "invalid")
    )
    status_df = with_status(make_string_df(spark, "name_pattern", expected))
    assert dict(values(status_df, "name_pattern", "status")) == expected


def test_case_is_ignored_but_accents_and_spaces_are_not(spark):
    names = ["Éclair Bow", "Eclair Bow", " Ring", "ΟΔΟΣ", "Ring\n", None]
    assert match_patterns(
        spark, ["éclair", "^ring", "^ ring$", "οδος", "ring$"], names
    ) == {
        ("éclair", "Éclair Bow"),
        ("^ring", "Ring\n"),
        ("^ ring$", " Ring"),
        ("οδος", "ΟΔΟΣ"),
        ("ring$", " Ring"),
    }


def test_character_classes_and_word_boundaries_are_ascii(spark):
    names = ["ébow", "elbow", "\N{ARABIC-INDIC DIGIT ONE}", "é"]
    assert match_patterns(spark, [r"\bbow", r"\Bbow", r"\d", r"^\w$"], names) == {
        (r"\bbow", "ébow"),
        (r"\Bbow", "elbow"),
    }


def test_brackets_and_ampersands_in_character_class_are_literals(spark):
    matches = match_patterns(
        spark, ["[[]", "[a[]", "[a&&b]", r"[\[\]]&"], ["[", "a", "&", "]&", "c"]
    )
    assert matches == {
        *[("[[]", "["), ("[a[]", "["), ("[a[]", "a"), (r"[\[\]]&", "]&")],
        *[("[a&&b]", "a"), ("[a&&b]", "&"), ("[a&&b]", "]&")],
    }


def test_matching_avoids_catastrophic_backtracking(spark):
    redos_patterns = [
        ".*" * 9 + r"\d",
        "(a|aa)+$",
        r"(\u0061*)*B\Z",
        "a?" * 40 + "a" * 40 + r"\s",
    ]
    names = ["7" + "a" * 60 + "!", "a" * 60 + "b", "a" * 40 + " 1"]
    start_time = time.monotonic()
    matches = match_patterns(spark, redos_patterns, names)
    assert time.monotonic() - start_time < 60
    assert matches == {
        (redos_patterns[n], names[m]) for n, m in [(0, 0), (0, 2), (2, 1), (3, 2)]
    }


def test_large_quantifiers_and_rare_escapes_do_not_slow_matching(spark):
    redos_patterns = [
        r"(.{0,40}){40}\d!",
        "^(a|aa){2,1500}$",
        ".*" * 12 + r"\h",
        "(a+){1,1001}?b",
    ]
    names = ["7" + "a" * 60 + "!", "b" + "a" * 60, "a" * 60, "ab 1!"]
    start_time = time.monotonic()
    matches = match_patterns(spark, redos_patterns, names)
    assert time.monotonic() - start_time < 60
    assert matches == {
        (redos_patterns[n], names[m]) for n, m in [(0, 3), (1, 2), (2, 3), (3, 3)]
    }


def test_re2_matches_jvm_semantics_for_escapes_and_quantifiers(spark):
    atoms = [
        *(
            r"\h",
            r"\H",
            r"\v",
            r"\V",
            r"\s",
            r"\S",
            r"\R",
            r"\e",
            r"\cI",
            r"\011",
            r"\0141",
        ),
        *(
            r"[\h!]",
            r"[^\H]",
            r"[\s]",
            r"[^\S\t]",
            r"[\v\e]",
            r"\\h",
            r"\u00e9",
            "(?<n>a)",
        ),
        *("a{1001}", "a{2,1001}", "(a{40}){26,}", "(a|!{0,40}){2,40}?"),
    ]
    infixes = [
        *" \t\n\v\x1b\x85\xa0\u2028\u3000!aÉ",
        "\r\n",
        "\\h",
        "aa",
        "a" * 1001,
        "a" * 1080,
    ]
    cases = [
        {"regex": f"^x*{atom}y*$", "name": f"x{infix}y"}
        for atom in atoms
        for infix in infixes
    ]
    linear_regex = patterns.build_search_plan(F.col("regex")).linear_regex
    result_df = make_df(spark, cases, "regex string, name string").select(
        "*",
        linear_regex.isNotNull().alias("is_linear"),
        patterns.search_with_re2(F.col("name"), linear_regex).alias("found"),
        F.regexp_like("name", patterns.build_search_regex(F.col("regex"))).alias(
            "expected"
        ),
    )
    assert (
        values(result_df.filter("not is_linear or found != expected"), "regex", "name")
        == []
    )


def test_malformed_quantifiers_and_escapes_do_not_affect_other_subscriptions(spark):
    malformed_patterns = [
        "{2}{3}a*",
        "a*b*{9999999999,1}",
        "a*b*){2000}",
        r"a*b*\uzzzz",
        "a*b*\\c",
        "a*b*\\",
    ]
    malformed_patterns.append("a*b*c{" + "9" * 5000 + "}")
    assert match_patterns(spark, [*malformed_patterns, "bow"], ["Bow"]) == {
        ("bow", "Bow")
    }


@pytest.mark.parametrize(
    "form", ["{}|{}", "({}|{})", "^(?:x?({})+|[{}]{{6}}\\.)$", "{:.3}|{:.3}"]
)
def test_grouped_and_short_patterns_yield_few_candidates_without_duplicates(
    spark, form
):
    rng = Random(4)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)
    ]
    regexes = [
        form.format(word, next_word if "[" not in form else "#")
        for word, next_word in zip(words, words[1:])
    ]
    index = SubscriptionIndex(
        make_df(spark, subscriptions(*regexes * 2), schemas.SUBSCRIPTIONS_SCHEMA)
    )
    pairs = values(
        index.candidates(make_string_df(spark, "clean_name", words * 3)),
        "clean_name",
        "name_pattern",
    )
    assert len(regexes) <= len(pairs) == len(set(pairs)) < 3 * len(regexes)


@pytest.mark.parametrize("max_broadcast_bytes", [2**30, 0])
def test_index_matches_brute_force_search(spark, max_broadcast_bytes):
    rng = Random(3)
    words = ["abab", "baba", "abba", "a", "b", "ab ", " ", "ÀbbÀ"]

    def generate_sequence(depth: int) -> str:
        atoms = [*words, *words, ".", "[ab|]", "[^a(]", r"\s", r"\x61", r"\|"]
        if depth:
            atoms += [
                f"({generate_alternation(depth - 1)})",
                f"(?:{generate_alternation(depth - 1)})",
            ] * 2
        quantifiers = [*[""] * 8, "?", "*", "+?", "{2}", "{0,1}"]
        parts = (
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 3))
        )
        return rng.choice(["", "", "^"]) + "".join(parts) + rng.choice(["", "", "$"])

    def generate_alternation(depth: int) -> str:
        return "|".join(
            generate_sequence(depth) for _ in range(rng.choice([1, 1, 2, 3]))
        )

    regexes = sorted(
        {generate_alternation(2) for _ in range(300)}
        | {"((((abab))))|baba", "abab|ababab"}
    )
    names = {
        "".join(rng.choices(words, k=rng.randrange(5))).swapcase() for _ in range(200)
    }
    expected = {
        (regex, name)
        for regex in regexes
        for name in names
        if re.search(regex, name, re.I)
    }
    assert (
        match_patterns(spark, regexes, names, max_broadcast_bytes=max_broadcast_bytes)
        == expected
    )


def test_case_folding_is_consistent_with_case_insensitive_matching(spark):
    letters = [
        chr(code_point)
        for code_point in range(0x2200)
        if chr(code_point).lower() != chr(code_point).upper()
    ]
    cases = [
        {"a": letter, "b": variant}
        for letter in letters
        for variant in {*letter.lower(), *letter.upper(), *letter.upper().lower()}
    ]
    pairs_df = make_df(spark, cases, "a string, b string")
    matches_df = pairs_df.filter(
        F.regexp_like("a", patterns.build_search_regex(F.col("b")))
    )
    assert matches_df.count() > 2000
    assert matches_df.filter(
        patterns.fold_case(F.col("a")) != patterns.fold_case(F.col("b"))
    ).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [2**30, 0])
def test_spans_of_any_duration_match_only_rows_in_their_time_range(
    spark, max_broadcast_bytes
):
    rng = Random(5)
    starts = [-40_000_000, 0, *(rng.uniform(-5000, 5000) for _ in range(8))]
    durations = [
        None,
        -90,
        -0.001,
        0,
        0.001,
        1,
        64 / 60,
        512 / 60,
        70,
        3000,
        50_000_000,
    ]
    intervals = [
        (at_minute(s), None if n is None else at_minute(s + n))
        for s in starts
        for n in durations
    ]
    spans = [
        span | {"opened_at": opened_at, "closed_at": closed_at}
        for span, (opened_at, closed_at) in zip(
            subscriptions(*["bow", "bow", "ring", "("] * 30), intervals
        )
    ]
    timestamps = sorted(
        {bound for interval in intervals for bound in interval if bound}
    )
    rows = [
        {"seq": seq, "ts": ts, "clean_name": "Bow"} for seq, ts in enumerate(timestamps)
    ]
    expected = [
        (span["sub_id"], seq)
        for span in spans
        for seq, ts in enumerate(timestamps)
        if span["name_pattern"] == "bow" and span["opened_at"] <= ts
        if span["closed_at"] is None or ts < span["closed_at"]
    ]
    index = SubscriptionIndex(
        make_df(spark, spans, schemas.SUBSCRIPTION_SPANS_SCHEMA), max_broadcast_bytes
    )
    listings_df = make_df(spark, rows, "seq bigint, ts timestamp, clean_name string")
    assert values(index.match_while_open(listings_df), "sub_id", "seq") == expected


def test_names_are_not_joined_with_inactive_subscriptions(spark, rig, monkeypatch):
    row_counts = []

    def materialize_and_count(df, aggregate):
        materialized_df, metric = materialize_measuring(df, aggregate)
        row_counts.append(materialized_df.count())
        return materialized_df, metric

    monkeypatch.setattr(
        "bargain_radar.operators.subscriptions.materialize_measuring",
        materialize_and_count,
    )
    consecutive_spans = (
        {
            "sub_id": n,
            "name_pattern": "bow",
            "opened_at": at_minute(n),
            "closed_at": at_minute(n + 1),
        }
        for n in range(50)
    )
    spans_df = make_df(spark, consecutive_spans, schemas.SUBSCRIPTION_SPANS_SCHEMA)
    stream, add_data = rig.source("listings", schemas.LISTINGS_SCHEMA)
    alert_sink = alert_table(spark, rig.path("alerts"))
    with StreamJob(spark, rig.path("job")) as job:
        alert_on_listings(job, stream, spans_df, alert_sink, only_while_open=True)
        add_data(*(make_listing(n, n, type_line=f"Bow {n}") for n in range(50)))
        job.catch_up()
    assert values(alert_sink.read(), "sub_id", "seq") == [(n, n) for n in range(50)]
    assert max(row_counts) == 50
