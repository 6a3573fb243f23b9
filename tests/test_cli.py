import json
from datetime import timedelta

import pytest

from bargain_radar import Currency, Rules, SlidingWindow
from bargain_radar.cli import build_parser, main, build_rules
from bargain_radar.sources.tables import item_table, lookup_table
from bargain_radar.sources.topics import FolderTopic
from tests.builders import (
    make_fetch,
    make_item,
    make_listing,
    page_text,
    make_stash,
    subscriptions,
    write_tables,
)
from tests.comparison import values


def test_builds_rules_from_options():
    options = (
        "--league Solo --currencies exa=90 bead=1/4 --dedup-window 10/2 --min-count 3"
    )
    args = build_parser().parse_args(
        f"rebuild --listings a --output b {options}".split()
    )
    assert build_rules(args) == Rules(
        league="Solo",
        currencies=(Currency("exa", 90), Currency("bead", 1, 4)),
        dedup_window=SlidingWindow(timedelta(minutes=10), timedelta(minutes=2)),
        min_count=3,
    )


@pytest.mark.parametrize(
    "option", ["--stats-window 7/5", "--currencies exa", "--max-price 0"]
)
def test_invalid_options_are_usage_errors(option):
    with pytest.raises(SystemExit):
        main(f"rebuild --listings a --output b {option}".split())


def test_query_writes_result(spark, tmp_path):
    tables_dir = write_tables(tmp_path, listings=[make_listing(1, 0, 7)])
    main(
        [
            "query",
            "note_prices",
            "--tables",
            tables_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "price") == [7]


def test_query_accepts_only_declared_parameters(spark, tmp_path):
    pages = [make_fetch(n, f"c{n}", page_text(f"c{n + 1}")) for n in range(4)]
    command = [
        "query",
        "replay_from_cursor",
        "--tables",
        write_tables(tmp_path, feed_pages=pages),
    ]
    main([*command, f"--output={tmp_path}/walk", "--set", "start=c1", "page_budget=2"])
    assert values(spark.read.parquet(f"{tmp_path}/walk"), "change_id") == ["c1", "c2"]
    with pytest.raises(SystemExit):
        main([*command, "--set", "batches=2"])


def test_ingest_from_cursor_prints_next_cursor(spark, tmp_path, capsys):
    pages = [
        make_fetch(n, f"c{n}", page_text(f"c{n + 1}", make_stash("s", make_item("a"))))
        for n in range(4)
    ]
    path_args = f"--pages={write_tables(tmp_path, feed_pages=pages)}/feed_pages.parquet"
    path_args += f" --listing-topic={tmp_path}/topic --job={tmp_path}/job"
    main(f"ingest {path_args} --from-cursor c1 --page-budget 2".split())
    assert capsys.readouterr().out == "c3\n"
    assert values(FolderTopic(spark, f"{tmp_path}/topic").read(), "msg_offset") == [
        1,
        2,
    ]


def test_pipeline_runs_end_to_end_from_page_files_to_alert_payloads(spark, tmp_path):
    def run_job(command: str, *path_options: str) -> None:
        path_args = [f"--{option}={tmp_path}/{option}" for option in path_options]
        main(
            [
                *command.split(),
                *path_args,
                f"--job={tmp_path}/jobs/{command.split()[0]}",
                "--finish",
            ]
        )

    write_tables(tmp_path, subscriptions=subscriptions("storm"))
    (tmp_path / "subscriptions.parquet").rename(tmp_path / "subscriptions")
    (tmp_path / "pages").mkdir()
    offers = [make_item("a", 30), make_item("b", 32), make_item("c", 4)]
    (tmp_path / "pages" / "0.json").write_text(page_text("1", make_stash("s", *offers)))

    run_job("ingest --page-files", "pages", "listing-topic")
    run_job("analyze", "listing-topic", "enriched-topic", "stats-topic")
    run_job(
        "serve",
        "enriched-topic",
        "stats-topic",
        "subscriptions",
        "items",
        "lookup",
        "alert-topic",
    )

    assert values(item_table(spark, f"{tmp_path}/items").read(), "price") == [4, 30, 32]
    assert values(lookup_table(spark, f"{tmp_path}/lookup").read(), "avg_price") == [22]
    [payload] = values(
        FolderTopic(spark, f"{tmp_path}/alert-topic").read(), "msg_value"
    )
    assert json.loads(json.loads(payload)["value"])["id"] == "c"
