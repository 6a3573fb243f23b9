"""Compare every built-in query with its SQL or plain Python reference implementation."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import itemgetter

import pytest
from pyspark.sql import SparkSession

from bargain_radar import schemas
from bargain_radar.cli import QUERIES
from bargain_radar.plans import sql
from bargain_radar.sources.inputs import read_table
from tests import brute_force
from tests.brute_force import drop_null_fields
from tests.builders import force_hot_key_splitting, subscriptions
from tests.comparison import (
    Rows,
    assert_same_rows,
    select_columns,
    collect_rows,
    run_reference_sql,
)

ResultLoader = Callable[[str], Rows]

POSITION_COLUMNS = ("fetch_id", "stash_pos", "item_pos")

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]
QUERIES_WITH_PYTHON = [
    *(
        "topics_to_alerts",
        "serve_subscription_alerts",
        "feed_to_alerts",
        "analyze_listing_topic",
    ),
    *("ingest_feed_to_topic", "replay_listings_to_topic", "archive_feed_pages"),
    *("seller_trade_groups", "stored_deal_payloads", "rejection_summary"),
    *("ingest_from_cursor", "reconcile_live_bargains"),
]

# Queries that slice or salt hot keys and have a SQL reference implementation.
KEY_SPLITTING_QUERIES = [
    *("dedup_per_window", "running_values_all_windows", "alert_timing_comparison"),
    *(
        "resold_bargains",
        "item_price_history",
        "hourly_price_candles",
        "clipped_price_stats",
    ),
    *(
        "cheapest_live_offers",
        "name_collisions",
        "topic_delivery_audit",
        "stored_item_deals",
    ),
    *("item_change_feed", "stash_snapshot_changes", "page_cursors", "deal_alerts"),
    *("stream_deal_alerts", "stream_items_with_stats"),
]


@contextmanager
def started(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Iterator[ResultLoader]:
    """Run queries concurrently, since a single query on tiny tables leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(_run_query, spark, folder, name) for name in names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


def _run_query(spark: SparkSession, folder: str, name: str) -> Rows:
    return collect_rows(QUERIES[name](spark, folder))


class TestWithHotKeysSplit:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, spark, awkward_folder) -> Iterator[ResultLoader]:
        names = [*KEY_SPLITTING_QUERIES, "seller_trade_groups"]
        with force_hot_key_splitting(spark), started(
            spark, awkward_folder, reversed(names)
        ) as load_result:
            yield load_result

    def test_no_trade_group_changes(self, result_of, awkward_folder):
        test_trade_groups(result_of, awkward_folder)


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, data_folder, awkward_folder) -> str:
    return (
        awkward_folder if request.param == "awkward" else str(data_folder / "sf0.001")
    )


@pytest.fixture(scope="module")
def result_of(spark, folder) -> Iterator[ResultLoader]:
    with started(
        spark, folder, [*QUERIES_WITH_PYTHON, *QUERIES_WITH_SQL]
    ) as load_result:
        yield load_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, folder, name):
    expected = run_reference_sql(name, folder)
    assert expected
    assert_same_rows(result_of(name), expected)


@pytest.fixture
def item_records(spark, folder) -> Rows:
    expected = []
    pages = collect_rows(read_table(spark, folder, "feed_pages"))
    for position, ts, cursor, fields in brute_force.iter_page_items(pages):
        row = brute_force.to_listing(position, ts, fields) | dict(
            zip(POSITION_COLUMNS, position)
        )
        row["msg_key"] = f"{ts:%d/%m/%y %H:%M:%S}{cursor}"
        row["msg_value"] = drop_null_fields(fields)
        expected.append(row | {"field_count": len(row["msg_value"])})
    return expected


def test_ingest_publishes_every_item_with_all_its_fields(result_of, item_records):
    assert_matches_expected(
        _parse_json_column(result_of("ingest_feed_to_topic"), "msg_value"), item_records
    )


def test_live_bargains_are_reconciled_with_ordered_history(spark, result_of, folder):
    def find_bargains_by_seq(offers: Rows) -> dict:
        return {
            row["seq"]: row for row in brute_force.alerts(offers, subscriptions(""))
        }

    listings = collect_rows(read_table(spark, folder, "watched_listings"))
    evaluated_offers = {
        row["seq"]: row for row in brute_force.evaluate_offers_on_arrival(listings)
    }
    live_bargains = find_bargains_by_seq(evaluated_offers.values())
    batch_bargains = find_bargains_by_seq(brute_force.compute_market_listings(listings))
    expected = [
        row
        | {
            f"live_{name}": evaluated_offers.get(seq, {}).get(name)
            for name in ("n", "avg_price", "std_price")
        }
        | {
            "outcome": (
                "missed"
                if seq not in live_bargains
                else "confirmed" if seq in batch_bargains else "withdrawn"
            )
        }
        for seq, row in (live_bargains | batch_bargains).items()
    ]
    assert_matches_expected(result_of("reconcile_live_bargains"), expected)


def test_replayed_listings_decode_to_original_values(spark, result_of, folder):
    expected = []
    for row in collect_rows(read_table(spark, folder, "listings")):
        sockets = row["sockets"] and [
            dict(zip("gc", socket.values())) for socket in row["sockets"]
        ]
        fields = _to_record_fields(row, schemas.LISTING_RECORD_FIELDS)
        fields |= {"itemLevel": row["item_level"], "corrupted": row["corrupted"]}
        fields = drop_null_fields(fields | {"sockets": sockets, "mods": row["mods"]})
        expected.append(row | {"msg_value": fields, "field_count": len(fields)})
    assert_matches_expected(
        _parse_json_column(result_of("replay_listings_to_topic"), "msg_value"), expected
    )


def test_analyze_listing_topic(spark, result_of, folder):
    listings = {}
    for row in collect_rows(read_table(spark, folder, "listing_records")):
        position = (row["msg_partition"], row["msg_offset"])
        fields = brute_force.parse_json_object(row["msg_value"]) or {}
        listings[position] = row | brute_force.to_listing(position, row["ts"], fields)
    assert_matches_expected(
        result_of("analyze_listing_topic"),
        brute_force.compute_market_listings(listings.values()),
    )


@pytest.fixture
def offers_in_feed(spark, folder) -> Rows:
    pages = collect_rows(read_table(spark, folder, "feed_pages"))
    return brute_force.compute_market_listings(
        brute_force.to_listing(position, ts, fields)
        | dict(zip(POSITION_COLUMNS, position))
        for position, ts, _, fields in brute_force.iter_page_items(pages)
    )


def test_alerts_from_raw_pages(result_of, folder, offers_in_feed):
    expected = brute_force.alerts(
        offers_in_feed, run_reference_sql("usable_subscriptions", folder)
    )
    assert_matches_expected(result_of("feed_to_alerts"), expected)


def test_alerts_from_raw_pages_via_topics(result_of, folder, offers_in_feed):
    changes = brute_force.evaluate_item_changes(offers_in_feed)
    candidate_alerts = brute_force.alerts(
        changes, run_reference_sql("usable_subscriptions", folder)
    )
    expected = [
        _with_payload(row) for row in candidate_alerts if row["opened_at"] <= row["ts"]
    ]
    assert_matches_expected(_parse_payloads(result_of("topics_to_alerts")), expected)


def test_served_alerts_and_payloads(result_of, folder):
    writes = sorted(
        run_reference_sql("item_writes", folder), key=itemgetter(*schemas.RECORD_ORDER)
    )
    latest_writes = {(write["item_id"], write["ts"]): write for write in writes}
    deals = run_reference_sql("served_deals", folder)
    expected = [
        _with_payload(latest_writes[deal["item_id"], deal["ts"]] | deal)
        for deal in deals
    ]
    assert_matches_expected(
        _parse_payloads(result_of("serve_subscription_alerts")), expected
    )


def test_stored_deal_payloads(spark, result_of, folder):
    items_by_id = {
        row["item_id"]: row
        for row in collect_rows(read_table(spark, folder, "stored_items"))
    }
    deal_item_ids = {
        deal["item_id"] for deal in run_reference_sql("stored_item_deals", folder)
    }
    matches = [
        row
        for row in run_reference_sql("match_subscriptions", folder)
        if row["item_id"] in deal_item_ids
    ]
    expected = [
        _with_payload(items_by_id[match["item_id"]] | match) for match in matches
    ]
    assert_matches_expected(
        _parse_payloads(result_of("stored_deal_payloads")), expected
    )


def test_archive_keeps_latest_json_response_per_cursor(spark, result_of, folder):
    latest_pages = {}
    pages = collect_rows(read_table(spark, folder, "feed_pages"))
    for page in sorted(pages, key=itemgetter(*schemas.FETCH_ORDER)):
        if brute_force.parse_json_object(f'{{"value": {page["page_text"] or ""}}}'):
            latest_pages[page["change_id"]] = page
    assert_matches_expected(result_of("archive_feed_pages"), latest_pages.values())


def test_trade_groups(result_of, folder):
    accounts_by_item = defaultdict(set)
    for row in run_reference_sql("valid_sightings", folder):
        accounts_by_item[row["item_id"]].add(row["account_name"])
    expected = [
        {"account_name": account, "group_name": min(group), "group_size": len(group)}
        for account, group in brute_force.find_connected_components(
            accounts_by_item.values()
        ).items()
    ]
    assert_matches_expected(result_of("seller_trade_groups"), expected)


def test_rejection_totals_match_invalid_record_counts(spark, result_of, folder):
    valid_rows_by_source = {
        "feed_pages": [
            row
            for row in run_reference_sql("checked_pages", folder)
            if row["status"] == "ok"
        ],
        "listings": run_reference_sql("valid_sightings", folder),
        "enriched_records": run_reference_sql("item_writes", folder),
        "stats_records": run_reference_sql("stats_writes", folder),
    }
    summary = result_of("rejection_summary")
    for source, rows in valid_rows_by_source.items():
        source_df = read_table(spark, folder, source)
        get_key = itemgetter(
            *(name for name, dtype in source_df.dtypes if dtype == "bigint")
        )
        valid_keys = set(map(get_key, rows))
        rejected_count = sum(row["n"] for row in summary if row["source"] == source)
        assert rejected_count == len(
            set(map(get_key, collect_rows(source_df))) - valid_keys
        )


def assert_matches_expected(actual: Rows, expected: Iterable[dict]) -> None:
    """Assert that `actual` is non-empty and matches `expected`, ignoring extra expected columns."""
    assert actual
    assert_same_rows(actual, select_columns(expected, *actual[0]))


def _to_record_fields(row: dict, field_mapping: schemas.FieldMapping) -> dict:
    return drop_null_fields(
        {field: row[column] for column, (field, _) in field_mapping.items()}
    )


def _with_payload(row: dict) -> dict:
    payload = {
        "id": str(row["sub_id"]),
        "value": _to_record_fields(row, schemas.ALERT_ITEM_FIELDS),
    }
    return row | {"payload": payload}


def _parse_json_column(rows: Rows, column: str) -> Rows:
    assert not any("\n" in row[column] for row in rows)
    return [row | {column: drop_null_fields(json.loads(row[column]))} for row in rows]


def _parse_payloads(rows: Rows) -> Rows:
    parsed_rows = _parse_json_column(rows, "payload")
    for row in parsed_rows:
        row["payload"]["value"] = json.loads(row["payload"]["value"])
    return parsed_rows
