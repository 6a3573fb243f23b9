"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from bargain_radar.cli import QUERIES
from bargain_radar.operators.validation import REQUIRED_LISTING_COLUMNS


@pytest.fixture
def plan_of(spark, awkward_folder, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\(\d+\) Exchange", plan))


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("note_prices", 0),
        ("stored_item_deals", 0),
        ("dedup_listings", 1),
        ("dedup_per_window", 1),
        ("listing_spells", 1),
        ("sighting_counts", 2),
        ("type_counts", 3),
        ("price_moments", 3),
        ("price_stats", 3),
        ("bargain_listings", 2),
        ("item_price_history", 2),
        ("running_values_all_windows", 3),
    ],
)
def test_shuffle_count(plan_of, name, count):
    assert count_shuffles(plan_of(name)) == count


def test_running_statistics_add_only_one_sort(plan_of):
    plans = plan_of("price_stats"), plan_of("bargain_listings")
    sorts_before, sorts_after = (plan.count(") Sort\n") for plan in plans)
    assert sorts_after == sorts_before + 1


def test_panes_are_aggregated_before_window_expansion(plan_of):
    tree = plan_of("price_stats").split("\n\n")[0]
    assert tree[tree.index("Expand") :].count("Exchange") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("price_stats")
    assert "IsNotNull(item_id)" in re.search("PushedFilters: .*", plan)[0]
    read_columns = set(re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]))
    assert read_columns == {"seq", "ts", "note", *REQUIRED_LISTING_COLUMNS}


def test_note_is_parsed_once(plan_of):
    assert plan_of("bargain_listings").count("[0-9].*") == 1


@pytest.mark.parametrize(
    "name",
    ["recent_alerts", "alert_rule_backtest", "flatten_stashes", "record_field_profile"],
)
def test_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_of(name))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert (
        len(re.findall(r"row_number\(\), 10, Partial", plan_of("recent_alerts"))) >= 1
    )


def test_windows_over_large_input_are_partitioned_by_slice(plan_of, split_hot_keys):
    assert re.search(
        r"hashpartitioning\(clean_name#\d+, _slice#", plan_of("running_price_stats")
    )
