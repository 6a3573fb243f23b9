"""Declared schemas of the tables, and the JSON field that carries each column in a record."""

LISTINGS_SCHEMA = """
    seq bigint, ts timestamp, item_id string, account_name string, stash_id string,
    stash_name string, item_name string, type_line string, note string, league string,
    x int, y int, icon string, item_level int, corrupted boolean,
    sockets array<struct<link_group: int, colour: string>>, mods array<string>
"""
MARKET_SCHEMA = """
    seq bigint, ts timestamp, item_id string, account_name string, stash_id string,
    stash_name string, league string, type_line string, note string, x int, y int, icon string,
    clean_name string, currency string, price double, is_priced boolean
"""
FEED_PAGES_SCHEMA = (
    "fetch_id bigint, change_id string, fetched_at timestamp, page_text string"
)
RECORD_POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint, ts timestamp"
RECORD_SEQ_TYPE = "struct<msg_partition: bigint, msg_offset: bigint>"
RECORDS_SCHEMA = f"{RECORD_POSITION_SCHEMA}, msg_key string, msg_value string"
ITEMS_SCHEMA = """
    item_id string, clean_name string, type_count bigint, account_name string, x int, y int,
    note string, icon string, league string, price double, stash_name string,
    private_message string
"""
STATS_SCHEMA = "clean_name string, avg_price double, std_price double, threshold double"
SUBSCRIPTIONS_SCHEMA = "sub_id bigint, name_pattern string, opened_at timestamp"
SUBSCRIPTION_SPANS_SCHEMA = f"{SUBSCRIPTIONS_SCHEMA}, closed_at timestamp"
SELLER_RULINGS_SCHEMA = (
    "ruling_id bigint, account_name string, ruled_at timestamp, is_upheld boolean"
)

# The order in which things happened. `seq` may be of any orderable type, also a struct.
LISTING_ORDER = ("ts", "seq")
RECORD_ORDER = ("ts", "msg_partition", "msg_offset")
FETCH_ORDER = ("fetched_at", "fetch_id")
SNAPSHOT_ORDER = (*FETCH_ORDER, "stash_pos")

# A record layout maps each column to its JSON field and its type.
FieldMapping = dict[str, tuple[str, str]]

FEED_STASH_FIELDS: FieldMapping = {
    "account_name": ("accountName", "string"),
    "stash_id": ("id", "string"),
    "stash_name": ("stash", "string"),
}
FEED_ITEM_FIELDS: FieldMapping = {
    "item_id": ("id", "string"),
    "item_name": ("name", "string"),
    "type_line": ("typeLine", "string"),
    "note": ("note", "string"),
    "league": ("league", "string"),
    "x": ("x", "int"),
    "y": ("y", "int"),
    "icon": ("icon", "string"),
}
LISTING_RECORD_FIELDS: FieldMapping = {
    **FEED_ITEM_FIELDS,
    "account_name": ("accountName", "string"),
    "stash_id": ("stashID", "string"),
    "stash_name": ("stashName", "string"),
}
ENRICHED_RECORD_FIELDS: FieldMapping = {
    "item_id": ("id", "string"),
    "clean_name": ("cleanName", "string"),
    "type_count": ("count", "bigint"),
    "account_name": ("accountName", "string"),
    "x": ("x", "int"),
    "y": ("y", "int"),
    "note": ("note", "string"),
    "icon": ("icon", "string"),
    "league": ("league", "string"),
    "price": ("price", "double"),
    "stash_name": ("stashName", "string"),
    "private_message": ("privateMessage", "string"),
}
STATS_RECORD_FIELDS: FieldMapping = {
    "clean_name": ("cleanName", "string"),
    "avg_price": ("avgPrice", "double"),
    "std_price": ("STD", "double"),
    "threshold": ("threshold", "double"),
}
ALERT_ITEM_FIELDS: FieldMapping = {
    **ENRICHED_RECORD_FIELDS,
    "clean_name": ("itemName", "string"),
    "account_name": ("sellerID", "string"),
}

ITEM_COLUMNS = tuple(ENRICHED_RECORD_FIELDS)
STATS_COLUMNS = tuple(STATS_RECORD_FIELDS)
STASH_LOCATION_COLUMNS = ("stash_name", "x", "y")
OFFER_COLUMNS = (*LISTING_ORDER, *LISTING_RECORD_FIELDS)
MARKET_COLUMNS = tuple(column.split()[0] for column in MARKET_SCHEMA.split(","))
