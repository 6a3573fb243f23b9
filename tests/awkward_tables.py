"""Random input tables with low-cardinality keys and coarse timestamps, to make edge cases common.

All data is synthetic, including the deliberately malformed records and pages.
"""

from random import Random

from tests.builders import (
    TAGS,
    at_minute,
    make_fetch,
    make_listing,
    page_text,
    make_record,
    make_stash,
    subscriptions,
)

NOTES = [
    *(f"~b/o {amount} chaos" for amount in (0, 1, 5, 5, 5, 7, 7.5, 998, 999, 50000)),
    *(
        "~b/o 13 fusing",
        "~b/o 13 fusing",
        "~B/O 1 EXA",
        "~b/o 60 jeweller",
        "~b/o 3 alchemy",
    ),
    *(
        "~b/o 1/2 exa",
        "~b/o 1e999 chaos",
        "~price 5 chaos",
        "~b/o 5 beads",
        "~b/o 4\nchaos",
    ),
    *("", None),
]
NAMES = [
    *[(f"{TAGS}Storm", "Bow")] * 5,
    *[
        ("Storm", "Bow"),
        ("storm", "Bow "),
        ("", "Ring"),
        ("", f"{TAGS}Ring"),
        ("Гроза", "Bow"),
    ],
    *[(None, "Bow"), ("Dusk", TAGS)],
]
CLEAN_NAMES = ["Storm Bow", "Storm Bow", "storm bow", " Ring", "Гроза Bow", "", None]
LEAGUES = [*["Standard"] * 8, "Solo Standard", "standard", "Hardcore", None]
SELLERS = [*["ann"] * 5, "Ann", "ab", "a", "зоя", "", None]
ITEM_IDS = [*["hot"] * 6, "c", "bc", *"defghijk", "", None]
STASH_IDS = ["s1", "s1", "s2", "s3", "s4", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "[]",
    "pong",
    '{"id": "cut',
    '{"id": "c"} and more',
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "listings": _generate_listings(rng),
        "feed_pages": _generate_feed_pages(rng),
        "listing_records": _generate_topic_records(
            rng, lambda: _random_item(rng) | _random_seller_fields(rng)
        ),
        "enriched_records": _generate_topic_records(
            rng, lambda: _random_enriched_item(rng)
        ),
        "stats_records": _generate_topic_records(rng, lambda: _stats(rng)),
        "stored_items": _generate_stored_items(rng),
        "stored_stats": [
            {
                "clean_name": "Storm Bow",
                "avg_price": 9.0,
                "std_price": 4.0,
                "threshold": 1.0,
            },
            {
                "clean_name": " Ring",
                "avg_price": 9.0,
                "std_price": 0.0,
                "threshold": float("nan"),
            },
            {"clean_name": "storm bow", "avg_price": float("nan"), "std_price": 1.0},
            {"clean_name": "Гроза Bow"},
        ],
        "subscriptions": [
            *subscriptions(
                "bow", "bow", "^storm", "^ ring$", "ГРОЗА|ring", "", "(", None, "axe"
            ),
            {"sub_id": 100, "name_pattern": "storm", "opened_at": at_minute(400)},
        ],
        "watched_listings": _generate_listings(rng),
        "subscription_spans": [
            {
                "sub_id": sub_id,
                "name_pattern": rng.choice(["(bow|axe)", "ing", "", "(", None]),
                "opened_at": at_minute(_random_minute(rng)),
                "closed_at": rng.choice([at_minute(_random_minute(rng)), None]),
            }
            for sub_id in range(30)
        ],
    }


def _random_minute(rng: Random) -> float:
    """Return a minute offset on or near a pane, window or day boundary."""
    burst_start = rng.choice([0, 55, 300, 355, 360, 420, 1430, 1440, 1800, 2880])
    return burst_start + rng.choice(
        [0, 0, 0.005, 0.5, 4.999, 5, 15, 19.999, 20, 25, 45]
    )


def _generate_listings(rng: Random) -> list[dict]:
    rows = []
    for seq in rng.sample(range(-50, 5000), 900):
        item_name, type_line = rng.choice(NAMES)
        overrides = {
            "item_id": rng.choice([*ITEM_IDS, f"item{seq}", f"item{seq}"]),
            "account_name": rng.choice(SELLERS),
            "stash_id": rng.choice([*STASH_IDS, f"stash{seq}"]),
            "note": rng.choice(NOTES),
            "league": rng.choice(LEAGUES),
            "x": rng.choice([0, 11, None]),
            "stash_name": rng.choice(["shop", 'a "b" \\ \n\U0001f3f9', "", None]),
            "item_level": rng.choice([1, 80, None]),
            "corrupted": rng.choice([True, False, None]),
            "sockets": rng.choice([[], [{"link_group": 0, "colour": "R"}], None]),
            "mods": rng.choice([[], ["+5 to Luck", ""], None]),
        }
        name_fields = {"item_name": item_name, "type_line": type_line}
        rows.append(make_listing(seq, _random_minute(rng), **name_fields, **overrides))
    duplicates = [row | {"seq": 5000 + i} for i, row in enumerate(rows[:60])]
    return rows + duplicates


def _random_item(rng: Random) -> dict:
    name, type_line = rng.choice(NAMES)
    return {
        "id": rng.choice([*ITEM_IDS, 12]),
        "name": name,
        "typeLine": type_line,
        "note": rng.choice(NOTES),
        "league": rng.choice(LEAGUES),
        "x": rng.choice([3, "4", "n/a", 1.5, 2**31, None]),
        "finish": rng.choice(["matt", {"gloss": [1, None]}, 0.25, True]),
    }


def _random_seller_fields(rng: Random) -> dict:
    stash_name = rng.choice(["shop", 12, None])
    return {
        "accountName": rng.choice(SELLERS),
        "stashID": "s1",
        "stashName": stash_name,
    }


def _generate_feed_pages(rng: Random) -> list[dict]:
    def random_stash() -> object:
        items = [_random_item(rng) for _ in range(rng.choice([0, 1, 4, 8]))]
        malformed_items = rng.choice(
            [[], [], [], [None], [7], ['{"id": "text"}'], [[{"id": "deep"}]]]
        )
        seller = rng.choice(SELLERS)
        stash = make_stash(
            rng.choice(STASH_IDS), *malformed_items, *items, accountName=seller
        )
        return rng.choice(
            [*[stash] * 9, stash | {"items": "none"}, {"id": "s2"}, None, "x"]
        )

    pages = []
    for fetch_id in range(80):
        cursor = fetch_id % 50
        next_cursor = {20: 20, 29: 25, 35: 10, 49: 99}.get(cursor, cursor + 1)
        text = page_text(
            str(next_cursor), *(random_stash() for _ in range(rng.randrange(4)))
        )
        if fetch_id >= 45 and rng.random() < 0.4:
            text = rng.choice(
                [*MALFORMED_PAYLOADS, page_text(5), '{"error": {"code": 429}}']
            )
        pages.append(make_fetch(fetch_id, str(cursor), text, _random_minute(rng)))
    return pages


def _generate_topic_records(rng: Random, value_factory) -> list[dict]:
    rows = []
    for offset in rng.sample(range(500), 300):
        value = (
            value_factory() if rng.random() < 0.9 else rng.choice(MALFORMED_PAYLOADS)
        )
        rows.append(
            make_record(
                offset, _random_minute(rng), value, partition=rng.choice([0, 0, 3])
            )
        )
    return rows + rows[:30]


def _random_enriched_item(rng: Random) -> dict:
    return {
        "id": rng.choice(ITEM_IDS),
        "cleanName": rng.choice(CLEAN_NAMES),
        "price": rng.choice([5.0, 5.0, "5.0", 1, 0, 999, -3, "NaN", "dear", None]),
        "count": rng.choice([2, 2, "2", None]),
        "accountName": "ann",
    }


def _stats(rng: Random) -> dict:
    return {
        "id": "ignored",
        "cleanName": rng.choice(CLEAN_NAMES),
        "avgPrice": rng.choice([6, 7.5, "4", None]),
        "STD": rng.choice([0, 1, 2.5, "NaN", "unknown"]),
        "threshold": -1.5,
    }


def _generate_stored_items(rng: Random) -> list[dict]:
    prices = [0.0, 1.0, 5.0, 5.0, 9.0, 999.0, -2.0, float("nan"), None]
    return [
        {
            "item_id": item_id,
            "clean_name": rng.choice(CLEAN_NAMES),
            "price": rng.choice(prices),
        }
        for item_id in ["hot", "c", "d", *(f"old{i}" for i in range(80))]
    ]
