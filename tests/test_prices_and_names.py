import math
from datetime import timedelta

import pytest

from bargain_radar import Currency, Rules, SlidingWindow, schemas
from bargain_radar.functions.names import format_purchase_message
from bargain_radar.operators.market import with_clean_name, with_price
from tests.builders import TAGS, make_string_df, make_df, make_listing
from tests.comparison import values

PRICE_CASES = {
    "~b/o 5 chaos": 5,
    "~B/O 5 CHAOS": 5,
    "~b/o 1.5 exa": 124.5,
    "~b/o 24 jeweller": 2,
    "~b/o 7 fusing": 7 / 2.9,
    "~b/o 5 alchemy": 2,
    "~b/o 0 chaos": 0,
    "~b/o\t5\tchaos": 5,
    " ~b/o  5  chaos": 5,
    "~b/o 5\nchaos or near": 5,
    "~b/o 5. chaos": 5,
    "~b/o -5 chaos": 5,
    "~b/o 5d chaos": 5,
    "~b/o .5 exa": 415,
    "~b/o 1e2 chaos": 100,
    "~b/o 1e999 chaos": math.inf,
    "~b/o 2 exa/chaos": 2,
    "~b/o 3 hexagon": 249,
    "swaps welcome, " * 500 + "~b/o 5 chaos": 5,
    "~price 5 chaos": -2,
    "": -2,
    "~b/o 5 alt": -1,
    "~b/o chaos": -3,
    "~b/o 5chaos": -3,
    "~b/o 1,5 chaos": -3,
    "~b/o 1_000 chaos": -3,
    "~b/o 0x1p3 chaos": -3,
    "~b/o 5 chaos each": -3,
    "~b/o 5 chaos ": -3,
    "~b/o 5 chaos\nask": -3,
    "~b/o 5\N{NO-BREAK SPACE}chaos": -3,
    "~b/o \N{FULLWIDTH DIGIT SEVEN} chaos": -3,
    "6L ~b/o 5 chaos": -3,
    "~b/o 1/2 exa": -249,
    "~b/o jeweller": -0.25,
    None: None,
}

NAME_CASES = {
    (f"{TAGS}Gale", "Long Bow"): "Gale Long Bow",
    ("Gale", "Long Bow"): "Gale Long Bow",
    ("", "Long Bow"): " Long Bow",
    ("", f"{TAGS}Quick Flask"): "Quick Flask",
    (f"{TAGS}Doom", f"{TAGS}Ring"): "Ring",
    ("<<set:M>><<set:S>>Doom", "Ring"): "<<set:M>><<set:S>>Doom Ring",
    (f"Old {TAGS}Doom", "Ring"): "Doom Ring",
    ("Doom", TAGS): f"Doom {TAGS}",
    (f"{TAGS}Doom", TAGS): f"{TAGS}Doom {TAGS}",
    (f"{TAGS}a >> b", "Ring"): " b Ring",
    (f"{TAGS}Two\nLines >>", "Ring"): "Two\nLines >> Ring",
    (None, "Ring"): None,
    ("Doom", None): None,
}


def test_parses_prices_from_notes(spark):
    priced_df = with_price(make_string_df(spark, "note", PRICE_CASES))
    assert dict(values(priced_df, "note", "price")) == PRICE_CASES


def test_parses_amount_and_currency_without_buyout_tag(spark):
    priced_df = with_price(
        make_string_df(spark, "note", ["~price 5 exa", "offers", None])
    )
    assert values(priced_df, "amount", "currency") == [
        (None, None),
        (-3, None),
        (5, "exa"),
    ]


def test_currencies_are_matched_in_configured_order(spark):
    rules = Rules(currencies=(Currency("bead", chaos=3, units=4), Currency("chaos")))
    notes_df = make_string_df(
        spark, "note", ["~b/o 8 chaos/beads", "~b/o 8 chaos", "~b/o 8 exa"]
    )
    assert values(with_price(notes_df, rules), "price") == [-1, 6, 8]


def test_clean_names(spark):
    rows = [
        {"item_name": name, "type_line": type_line} for name, type_line in NAME_CASES
    ]
    named_df = with_clean_name(
        make_df(spark, rows, "item_name string, type_line string")
    )
    assert {
        (name, type_line): clean_name
        for name, type_line, clean_name in named_df.collect()
    } == NAME_CASES


def test_purchase_message_inserts_values_verbatim(spark):
    row = make_listing(1, 0, 100, item_name="", stash_name="{трейд} 100%", x=None)
    named_df = with_clean_name(make_df(spark, [row], schemas.LISTINGS_SCHEMA))
    assert named_df.select(format_purchase_message()).first()[0] == (
        "@ann Hi, I would like to buy your  Bow listed for ~b/o 100 chaos in Standard "
        "(stash tab {трейд} 100%; position: left null, top 2)"
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: SlidingWindow(timedelta(minutes=7), timedelta(minutes=5)),
        lambda: SlidingWindow(timedelta(seconds=1), timedelta(0)),
        lambda: Currency("Chaos"),
        lambda: Currency("chaos", units=0),
        lambda: Rules(currencies=()),
        lambda: Rules(min_price=5, max_price=5),
        lambda: Rules(lateness=timedelta(seconds=-1)),
    ],
)
def test_invalid_rules_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
