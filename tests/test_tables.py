from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from bargain_radar import schemas
from bargain_radar.jobs import archive
from bargain_radar.jobs.daily_prices import DailyPriceTable
from bargain_radar.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from bargain_radar.sources.tables import AppendTable, SnapshotTable, UpsertTable
from bargain_radar.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.builders import at_minute, make_fetch, make_df, make_listing, page_text
from tests.comparison import values

VERSIONED_SCHEMA = "key string, version int"


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('cut short')) as id"
    )


def make_versioned_df(spark, **versions):
    return make_df(
        spark,
        ({"key": key, "version": version} for key, version in versions.items()),
        VERSIONED_SCHEMA,
    )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), "a")
    table.append(spark.range(2), "a")
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), "b")
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(5, 6), "b")
    assert values(spark.read.parquet(table.folder.path), "id") == [0, 1, 5]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert values(SnapshotTable(spark, str(tmp_path)).read(), "id") == [0]


def test_replayed_batch_reads_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id, row_id in [("a", 1), ("b", 2), ("b", 3)]:
        table.replace(spark.range(row_id, row_id + 1), batch_id)
    assert values(table.read(before="b"), "id") == [1]
    assert values(table.read(before="c"), "id") == [2]


def test_table_instance_deletes_only_versions_it_wrote(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1), "earlier")
    table = SnapshotTable(spark, str(tmp_path))
    for batch_id in "abcd":
        table.replace(spark.range(1), batch_id)
    assert [name.split("-")[-1] for name in table.folder.names()] == [
        "notes.txt",
        "earlier",
        *"cd",
    ]


def test_upsert_keeps_latest_row_across_out_of_order_writes_and_compaction(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], ["version"], VERSIONED_SCHEMA, compact_after=2
    )
    table.upsert(make_versioned_df(spark, a=0, b=0, c=0).drop("version"))
    for versions in [{"a": 5}, {"a": 3, "b": 1}, {"a": 5}, {"d": 2}, {"b": 4}]:
        table.upsert(make_versioned_df(spark, **versions))
    assert values(table.read(), "key", "version") == [
        ("a", 5),
        ("b", 4),
        ("c", None),
        ("d", 2),
    ]
    assert values(
        table.read(keys_of=make_versioned_df(spark, b=0, z=0)), "version"
    ) == [4]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_key_lookup_prunes_files_in_large_table(spark, tmp_path, split_hot_keys):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], ["version"], VERSIONED_SCHEMA, 2, part_bytes=4000
    )
    backfill_df = spark.range(30_000).selectExpr("string(id) as key", "0 as version")
    SnapshotTable(spark, str(tmp_path)).replace(backfill_df)
    assert values(table.read(keys_of=make_versioned_df(spark, **{"7": 0})), "key") == [
        "7"
    ]
    for version in (1, 2, 3):
        table.upsert(
            make_versioned_df(spark, **{"7": version, f"new{version}": version}),
            f"b{version}",
        )
    assert [name.split("-")[-1] for name in table.folder.names()[-2:]] == [
        "merged",
        "upsert",
    ]

    keys_df = make_versioned_df(spark, **dict.fromkeys(["7", "8", "new1", "absent"], 0))
    result_df = table.read(keys_of=keys_df, before="b3")
    assert values(result_df, "key", "version") == [("7", 2), ("8", 0), ("new1", 1)]
    scanned_table_files = [
        file for file in result_df.inputFiles() if str(tmp_path) in file
    ]
    assert len(scanned_table_files) <= 5 and len(table.read().inputFiles()) > 25
    assert tuple(table.read().selectExpr("count(*)", "sum(version)").first()) == (
        30_003,
        9,
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert scoped_dir.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        scoped_dir.parent
        == unscoped_dir.parent
        == Path(checkpoint_dir.removeprefix("file:"))
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "table")


def test_open_topic_parses_addresses(spark, tmp_path):
    topic = open_topic(spark, "kafka://one:9092,two:9092/listings")
    assert isinstance(topic, KafkaTopic) and topic.name == "listings"
    assert topic.options == {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_archive_over_several_runs(spark, tmp_path):
    def run_archive(*fetches: dict) -> str:
        return archive.archive_pages(
            make_df(spark, fetches, schemas.FEED_PAGES_SCHEMA), str(tmp_path)
        )

    # The truncated response is synthetic test data.
    first_fetch = make_fetch(1, "0", page_text("old"))
    refetch = make_fetch(3, "0", " " + page_text("a"))
    assert run_archive(make_fetch(0, "0", '{"next_')) == "0"
    assert run_archive(refetch, make_fetch(4, "a", page_text("b"))) == "b"
    assert (
        run_archive(
            first_fetch,
            refetch,
            make_fetch(5, "a", None),
            make_fetch(6, "b", '{"error": 429}'),
        )
        == "b"
    )
    table = archive.open_page_archive(spark, str(tmp_path))
    assert values(table.read(), "change_id", "fetch_id") == [
        ("0", 3),
        ("a", 4),
        ("b", 6),
    ]
    assert archive.get_archived_page(table, "0") == refetch["page_text"]
    assert archive.get_archived_page(table, "c") is None


def test_daily_prices_incremental_refresh_rewrites_only_affected_days(spark, tmp_path):
    def refresh(*rows: dict) -> list:
        table = DailyPriceTable(spark, str(tmp_path))
        table.refresh(make_df(spark, rows, schemas.LISTINGS_SCHEMA))
        return values(table.read(), "utc_day", "n", "loaded_through")

    days = [at_minute(1440 * day_offset).date() for day_offset in range(4)]
    initial_listings = [
        make_listing(1, 60),
        make_listing(2, 3 * 1440 + 5, item_id="same"),
    ]
    assert refresh(*initial_listings) == [(days[0], 1, 2), (days[3], 1, 2)]

    # A late-arriving listing from just before midnight makes the next day's only listing a duplicate.
    late_listing = make_listing(3, 3 * 1440 - 5, item_id="same")
    assert refresh(*initial_listings, late_listing) == [
        (days[0], 1, 2),
        (days[2], 1, 3),
    ]
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert refresh(*initial_listings, late_listing) == [
        (days[0], 1, 2),
        (days[2], 1, 3),
    ]
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
