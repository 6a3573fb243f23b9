"""Tests for JSON handling in records and feed pages. All malformed inputs are synthetic."""

import json

from pyspark.sql import functions as F

from bargain_radar import schemas
from bargain_radar.analytics.quality import profile_fields
from bargain_radar.functions import json_text
from bargain_radar.operators import feed, records
from bargain_radar.sources.inputs import read_page_files
from bargain_radar.sources.topics import from_kafka_rows, to_kafka_rows
from tests.builders import (
    make_string_df,
    make_fetch,
    make_df,
    make_item,
    page_text,
    make_record,
    make_stash,
)
from tests.comparison import values

JSON_OBJECTS = [
    "{}",
    ' {"a": 1}\r\n',
    '{"a": 1, "a": 2}',
    '{"a": {"b": 1, "b": [1e999, "]}"]}}',
]
NON_OBJECT_JSON = ["1", "null", '"{}"', "[]", "[{}]", "true"]
INVALID_JSON = [
    *(
        None,
        "",
        " ",
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}]',
        '{"a": 1}}',
        "1 2",
    ),
    *(
        '{}, {}], "x": [{}',
        "{}, {}]}",
        '{"a": {"b": tru}, "c": 1}',
        r'{"z": "\x"}',
        "<html>",
    ),
    *('{"a": 1},{"_end_of_text":1}]}', '{"a": 1},{"_end_of_text":true}]}', "{1.50: 2}"),
]


def make_records_df(spark, *payloads):
    rows = (make_record(offset, 0, payload) for offset, payload in enumerate(payloads))
    return make_df(spark, rows, schemas.RECORDS_SCHEMA)


def pages(spark, *texts):
    rows = (
        make_fetch(fetch_id, str(fetch_id), text) for fetch_id, text in enumerate(texts)
    )
    return make_df(spark, rows, schemas.FEED_PAGES_SCHEMA)


def test_valid_json_requires_exactly_one_complete_value(spark):
    df = make_string_df(spark, "text", JSON_OBJECTS + NON_OBJECT_JSON + INVALID_JSON)
    text_col = F.col("text")
    parsed_col = json_text.parse_object(text_col, "a: string")
    valid_df = df.filter(json_text.is_json_value(text_col))
    assert values(valid_df, "text") == sorted(JSON_OBJECTS + NON_OBJECT_JSON)
    assert values(df.filter(json_text.is_json_object(text_col)), "text") == sorted(
        JSON_OBJECTS
    )
    assert values(df.filter(parsed_col.isNotNull()), "text") == sorted(JSON_OBJECTS)


def test_string_fields_accept_any_json_value(spark):
    expected = {
        r'" aé\n"': " aé\n",
        "12": "12",
        "1.0": "1.0",
        "true": "true",
        "null": None,
    }
    expected['{"z": 1, "a": [2, "x"]}'] = '{"z":1,"a":[2,"x"]}'
    decoded_df = records.decode_listings(
        make_records_df(spark, *(f'{{"note": {literal}}}' for literal in expected))
    )
    assert values(decoded_df, "msg_offset", "note") == list(
        enumerate(expected.values())
    )


def test_integer_fields_accept_only_in_range_integers(spark):
    expected = {"3": 3, '"-4"': -4, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1e2", '" 3"', '"n/a"', '""', "true", "[1]"]
    )
    payloads = (f'{{"x": {literal}, "y": 7}}' for literal in expected)
    decoded_df = records.decode_listings(make_records_df(spark, *payloads))
    assert values(decoded_df, "msg_offset", "x") == list(enumerate(expected.values()))
    assert set(values(decoded_df, "y")) == {7}


def test_listing_record_reject_reasons(spark):
    valid_item = make_item("i1") | {"accountName": ""}
    payloads = [
        valid_item,
        valid_item | {"league": None, "name": None},
        {"ID": "i1"},
        json.dumps(valid_item)[:-1],
    ]
    assert values(
        records.decode_listings(make_records_df(spark, *payloads)),
        "item_id",
        "reject_reason",
    ) == [
        (None, "malformed"),
        (None, "missing_item_id"),
        ("i1", None),
        ("i1", "missing_league"),
    ]


def test_statistics_must_be_finite_numbers(spark):
    numbers = [
        "2",
        '"2.5"',
        "-1e2",
        "NaN",
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"1e999"',
        '"2d"',
    ]
    payloads = (
        f'{{"cleanName": "a", "avgPrice": 1, "threshold": 1, "STD": {n}}}'
        for n in numbers
    )
    decoded_df = records.decode_stats(make_records_df(spark, *payloads))
    assert values(decoded_df.filter("reject_reason is null"), "std_price") == [
        -100,
        2,
        2.5,
    ]


def test_set_fields_overwrites_given_fields_and_preserves_others(spark):
    texts = [
        "{ }",
        '{"a": [1.5, {"b": null}], "c": "}"}\n',
        '{"n": "old", "gone": 1, "a": "1"}',
    ]
    fields = {"n": F.lit(7), "gone": F.lit(None).cast("string")}
    updated_df = make_string_df(spark, "text", texts).select(
        json_text.set_fields(F.col("text"), fields)
    )
    assert [
        json.loads(row[0], object_pairs_hook=sorted) for row in updated_df.collect()
    ] == [
        [("n", 7)],
        [("a", [1.5, [("b", None)]]), ("c", "}"), ("n", 7)],
        [("a", "1"), ("n", 7)],
    ]


def test_field_profile_distinguishes_types_and_keeps_last_duplicate_key(spark):
    payload = r'{"a": 1, "a": "1", "": "[]", "q\"": null, "o": {"k": 1, "k": 2}, "big": 1e999}'
    profile_df = profile_fields(
        make_records_df(spark, payload, '{"a": [], "t": "true", "T": true}', "{}", "[]")
    )
    assert set(values(profile_df, "record_share")) == {1 / 3}
    assert values(profile_df, "field_name", "json_type") == [
        *[
            ("", "string"),
            ("T", "boolean"),
            ("a", "array"),
            ("a", "string"),
            ("big", "number"),
        ],
        *[("o", "object"), ('q"', "null"), ("t", "string")],
    ]


def test_parse_pages_assigns_status(spark):
    expected = {
        None: "empty",
        " \t\r\n": "empty",
        "\N{NO-BREAK SPACE}": "malformed",
        "[]": "malformed",
        page_text("1") + "x": "malformed",
        page_text(1): "incomplete",
        page_text(None): "incomplete",
        '{"next_change_id": "1", "stashes": "[]"}': "incomplete",
        '{"next_change_id": "1", "stashes": {}}': "incomplete",
        '{"next_change_id": "1", "Stashes": []}': "incomplete",
        '{"next_change_id": {"k": 1, "k": 2}, "stashes": []}': "incomplete",
        '{"next_change_id": 1, "next_change_id": "1", "stashes": []}': "ok",
        page_text(""): "ok",
    }
    parsed_df = feed.parse_pages(pages(spark, *expected))
    assert values(parsed_df, "fetch_id", "status") == list(enumerate(expected.values()))


def test_non_object_elements_are_skipped_without_shifting_positions(spark):
    non_objects = [None, 5, "", '{"id": "text"}', [make_item("nested")]]
    stashes = [
        *non_objects,
        make_stash("s", *non_objects, make_item('"s" \\'), {}),
        make_stash("t", items={"id": "x"}),
        {},
    ]
    pages_df = pages(spark, page_text("1", *stashes))
    parsed_df = feed.parse_pages(pages_df)
    assert values(feed.summarize_pages(parsed_df), "stash_count", "item_count") == [
        (3, 2)
    ]
    items_df = feed.flatten_stashes(feed.explode_stashes(parsed_df))
    assert values(items_df, "stash_pos", "item_pos", "item_id") == [
        (5, 5, '"s" \\'),
        (5, 6, None),
    ]
    published_df = feed.build_item_records(
        feed.parse_pages(pages_df, feed.ITEM_TEXT_TYPE)
    )
    assert values(records.decode_listings(published_df), "item_id") == [None, '"s" \\']


def test_read_page_files_derives_cursor_from_file_name(spark, tmp_path):
    (tmp_path / "0.json").write_text(
        page_text("1-1 +%", make_stash("s", make_item("a"))) + "\n"
    )
    (tmp_path / "1-1 +%.json").write_text("<html>")
    (tmp_path / "notes.txt").write_text("not a page")
    summaries_df = feed.summarize_pages(
        feed.parse_pages(read_page_files(spark, str(tmp_path)))
    )
    assert values(summaries_df, "change_id", "status", "item_count") == [
        ("0", "ok", 1),
        ("1-1 +%", "malformed", None),
    ]


def test_records_round_trip_through_kafka_rows(spark):
    sent_df = to_kafka_rows(
        make_records_df(spark, '{"é": 1}').withColumn("msg_key", F.lit("k"))
    )
    kafka_df = sent_df.selectExpr(
        *("binary(key) as key", "binary(value) as value"),
        *("3 as partition", "7L as offset", "now() as timestamp"),
    )
    received_df = from_kafka_rows(kafka_df)
    assert received_df.dtypes == make_records_df(spark).dtypes
    assert received_df.drop("ts").collect() == [(3, 7, "k", '{"é": 1}')]
    assert to_kafka_rows(received_df.drop("msg_key")).columns == ["value"]


NUMBER_LITERALS = [
    "1e999",
    "12345678901234567890.5",
    "12345678.5",
    "-0.00001",
    "1.50",
    "2E+3",
    "2.5",
    "7",
]


def test_string_fields_preserve_number_literals(spark):
    literals = [*NUMBER_LITERALS, '{"a":[1e999,"1e999",3]}']
    decoded_df = records.decode_listings(
        make_records_df(
            spark, *(f'{{"stashName": {literal}, "x": 3}}' for literal in literals)
        )
    )
    assert values(decoded_df, "stash_name", "x") == sorted(
        (literal, 3) for literal in literals
    )


def test_published_items_preserve_number_literals(spark):
    items = [
        f'{{"big": {number}, "deep": [{{"n": {number}}}], "note": ": 1.50,"{extra_field}}}'
        for number in NUMBER_LITERALS
        for extra_field in ("", ', "stashName": "stale"')
    ]
    texts = [
        page_text("1", make_stash("s", "ITEM")).replace('"ITEM"', text)
        for text in items
    ]
    published_df = feed.build_item_records(
        feed.parse_pages(pages(spark, *texts), feed.ITEM_TEXT_TYPE)
    )
    seller_fields = {"accountName": "ann", "stashID": "s", "stashName": "shop"}

    def parse_with_raw_floats(text: str) -> dict:
        return json.loads(text, parse_float=lambda number: [number])

    actual = [
        parse_with_raw_floats(value)
        for _, value in values(published_df, "msg_partition", "msg_value")
    ]
    assert actual == [parse_with_raw_floats(text) | seller_fields for text in items]
