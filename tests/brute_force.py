"""Row-by-row Python reference implementations for results the reference SQL does not cover."""

import json
import math
import re
import statistics
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from bargain_radar.functions.names import PURCHASE_MESSAGE_TEMPLATE
from bargain_radar.schemas import ITEM_COLUMNS, LISTING_RECORD_FIELDS

_CURRENCY_RATES = {
    "chaos": (1, 1),
    "exa": (83, 1),
    "jeweller": (1, 12),
    "fusing": (1, 2.9),
    "alchemy": (1, 2.5),
}
_REQUIRED_COLUMNS = ("item_id", "account_name", "league", "item_name", "type_line")


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def drop_null_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not None}


def iter_page_items(
    pages: Iterable[dict],
) -> Iterator[tuple[tuple, datetime, str, dict]]:
    """Yield the position, fetch time, next cursor and record fields of each item on a valid page."""
    for fetch in pages:
        page = parse_json_object(fetch["page_text"]) or {}
        next_cursor = page.get("next_change_id")
        for stash_pos, stash in _enumerate_objects(
            page.get("stashes") if isinstance(next_cursor, str) else []
        ):
            field_mapping = {
                "accountName": "accountName",
                "stashID": "id",
                "stashName": "stash",
            }
            seller_fields = {
                field: stash.get(source) for field, source in field_mapping.items()
            }
            for item_pos, item in _enumerate_objects(stash.get("items")):
                position = (fetch["fetch_id"], stash_pos, item_pos)
                yield position, fetch["fetched_at"], next_cursor, item | seller_fields


def _enumerate_objects(array: object) -> list[tuple[int, dict]]:
    elements = enumerate(array if isinstance(array, list) else [])
    return [(i, element) for i, element in elements if isinstance(element, dict)]


def to_listing(seq: tuple, ts: datetime, fields: dict) -> dict:
    row = {"seq": seq, "ts": ts}
    for column, (field, data_type) in LISTING_RECORD_FIELDS.items():
        value = fields.get(field)
        text = value if isinstance(value, str | None) else json.dumps(value)
        if data_type == "int":
            text = int(text) if (text or "").isdigit() and int(text) < 2**31 else None
        row[column] = text
    return row


def compute_market_listings(listings: Iterable[dict]) -> list[dict]:
    """Return deduplicated offers that pass the league and currency filters, with derived fields."""
    valid_rows = [
        row
        for row in listings
        if all(row[name] is not None for name in _REQUIRED_COLUMNS)
    ]
    last_pane_by_key, offers = {}, []
    for row in sorted(valid_rows, key=lambda row: (row["ts"], row["seq"])):
        note = row["note"] or ""
        dedup_key = (row["account_name"], row["item_id"], note)
        pane = (row["ts"] - datetime(1970, 1, 1)) // timedelta(minutes=5)
        is_new = pane - last_pane_by_key.get(dedup_key, -math.inf) >= 4
        last_pane_by_key[dedup_key] = pane
        if (
            is_new
            and "Standard" in row["league"]
            and any(currency in note.lower() for currency in _CURRENCY_RATES)
        ):
            offers.append(
                row | {"clean_name": _clean_name(row), "price": _parse_price(note)}
            )
            offers[-1].update(_compute_running_values(offers))
    return offers


def evaluate_offers_on_arrival(listings: Iterable[dict]) -> list[dict]:
    """Return priced offers, deduplicated in arrival order, with statistics as of each arrival."""
    valid_rows = [
        row
        for row in listings
        if all(row[name] is not None for name in _REQUIRED_COLUMNS)
    ]
    panes_by_key, offers = {}, []
    for row in sorted(valid_rows, key=lambda row: row["seq"]):
        note = row["note"] or ""
        seen_panes = panes_by_key.setdefault(
            (row["account_name"], row["item_id"], note), []
        )
        pane = (row["ts"] - datetime(1970, 1, 1)) // timedelta(minutes=5)
        is_new = all(abs(pane - seen_pane) > 3 for seen_pane in seen_panes)
        seen_panes.append(pane)
        is_eligible = "Standard" in row["league"] and any(
            currency in note.lower() for currency in _CURRENCY_RATES
        )
        if is_new and is_eligible and 0 <= _parse_price(note) < math.inf:
            offers.append(
                row | {"clean_name": _clean_name(row), "price": _parse_price(note)}
            )
            window_end = row["ts"].replace(
                minute=0, second=0, microsecond=0
            ) + timedelta(hours=1)
            offers[-1].update(
                _compute_running_values(
                    [offer for offer in offers if offer["ts"] < window_end]
                )
            )
    return offers


def _clean_name(row: dict) -> str:
    full_name = f"{row['item_name']} {row['type_line']}"
    return (
        re.split("<<set:.+>><<set:.+>><<set:.+>>", full_name, maxsplit=1)[-1]
        or full_name
    )


def _parse_price(note: str) -> float:
    if "~b/o" not in note.lower():
        return -2.0
    try:
        amount = float(re.search(r"[0-9].*\s", note, re.ASCII)[0])
    except (TypeError, ValueError):
        amount = -3.0
    chaos, units = next(
        rate for currency, rate in _CURRENCY_RATES.items() if currency in note.lower()
    )
    return amount * chaos / units


def _compute_running_values(offers: list[dict]) -> dict:
    current_offer = offers[-1]
    window_start = current_offer["ts"].replace(
        minute=0, second=0, microsecond=0
    ) - timedelta(hours=5)
    window_rows = [row for row in offers if row["ts"] >= window_start]
    values = {
        "type_count": sum(
            row["type_line"] == current_offer["type_line"] for row in window_rows
        ),
        "private_message": PURCHASE_MESSAGE_TEMPLATE.format_map(
            {
                name: "null" if value is None else value
                for name, value in current_offer.items()
            }
        ),
    }
    if not 0 <= current_offer["price"] < math.inf:
        return values | dict.fromkeys(["n", "avg_price", "std_price", "threshold"])
    same_name_prices = [
        row["price"]
        for row in window_rows
        if row["clean_name"] == current_offer["clean_name"]
    ]
    prices = [price for price in same_name_prices if 0 <= price < math.inf]
    mean = statistics.mean(prices)
    stddev = statistics.pstdev(prices)
    stats = {"avg_price": mean, "std_price": stddev, "threshold": mean - 2 * stddev}
    return values | stats | {"n": len(prices)}


def evaluate_item_changes(offers: list[dict]) -> list[dict]:
    """Return offers that change the item table, with the latest statistics at their timestamp."""
    storable_offers = [row for row in offers if math.isfinite(row["price"])]
    latest_per_item_second = {
        (row["item_id"], row["ts"].replace(microsecond=0)): row
        for row in storable_offers
    }
    stats = {(row["clean_name"], row["ts"]): row for row in offers if row["n"]}
    item_table, changes = {}, []
    for row in latest_per_item_second.values():
        item_values = [row[name] for name in ITEM_COLUMNS]
        if item_table.get(row["item_id"]) != item_values and row["n"]:
            latest_stats = stats[row["clean_name"], row["ts"]]
            changes.append(
                row | {name: latest_stats[name] for name in ("avg_price", "std_price")}
            )
        item_table[row["item_id"]] = item_values
    return changes


def alerts(offers: Iterable[dict], subscriptions: Iterable[dict]) -> list[dict]:
    """Match bargain offers to `subscriptions`, which must all have valid patterns."""
    return [
        row | subscription
        for row in offers
        if 0 < row["price"] < 999
        and row["price"] <= row["avg_price"] - row["std_price"] + 1e-9
        for subscription in subscriptions
        if re.search(subscription["name_pattern"], row["clean_name"], re.IGNORECASE)
    ]


def find_connected_components(
    hyperedges: Iterable[Iterable[str]],
) -> dict[str, set[str]]:
    """Map each node to its connected component, given groups of directly connected nodes."""
    component_by_node: dict[str, set[str]] = {}
    for nodes in hyperedges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
