import random
import re

import pyarrow as pa
import pytest

from bargain_radar.llm.decontamination import (
    LeakRule,
    PassageIndex,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    edit_distances,
    random_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edit_percent", [0, 10, 25])
def test_search_has_no_false_negatives_or_false_positives(edit_percent):
    rng = random.Random(edit_percent)
    alphabet = "abcé"

    def random_string(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    items = [random_string(length) for length in (20, 23, 40, 75)]
    texts = [
        random_string(rng.choice([0, 3, 40]))
        + apply_random_edits(rng, item, num_edits, alphabet)
        + random_string(num_edits % 3)
        for item in items
        for num_edits in range(0, 20)
    ]
    index = PassageIndex(list(enumerate(items)), LeakRule(edit_percent))
    for text, leaks in zip(texts, index.search(pa.array(texts)).to_pylist()):
        for item_id, item in enumerate(items):
            min_distance = min(edit_distances(item, text))
            item_leaks = [leak for leak in leaks if leak["item_id"] == item_id]
            expected = (
                min_distance
                if min_distance <= len(item) * edit_percent // 100
                else None
            )
            assert min((leak["edits"] for leak in item_leaks), default=None) == expected
            for leak in item_leaks:
                assert (
                    edit_distances(item, text[leak["start"] : leak["end"]])[-1]
                    == leak["edits"]
                )


@pytest.mark.parametrize("edit", ["{}0", "", "0"])
def test_finds_match_with_max_evenly_spaced_edits_on_any_diagonal(edit):
    item = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz", k=150))
    edit_positions = range(7, 135, 9)
    edited_item = "".join(
        edit.format(char) if pos in edit_positions else char
        for pos, char in enumerate(item)
    )
    texts = pa.array(["1" * shift + edited_item for shift in range(40)])
    results = PassageIndex([(1, item)], LeakRule()).search(texts).to_pylist()
    assert [[leak["edits"] for leak in leaks] for leaks in results] == [[15]] * len(
        texts
    )


def test_finds_every_occurrence_in_long_text():
    rng = random.Random(7)
    item = random_text(rng, 14).strip(".,")
    text = " ".join(
        f"{random_text(rng, rng.randint(1, 9))} {item}" for _ in range(1500)
    )
    (leaks,) = (
        PassageIndex([(1, item)], LeakRule()).search(pa.array([text])).to_pylist()
    )
    expected_spans = [match.span() for match in re.finditer(re.escape(item), text)]
    assert [(leak["start"], leak["end"]) for leak in leaks] == expected_spans


@pytest.mark.parametrize("block_chars", [1_000_000, 200])
def test_detects_and_drops_copies_excerpts_and_fuzzy_matches(spark, block_chars):
    rng = random.Random(8)
    question = random_text(rng, 15)
    essay = random_text(rng, 120)
    items = [
        (1, question),
        (1, question),
        (2, essay),
        (3, "one"),
        (4, None),
        (None, ""),
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    contaminated_texts = [
        f"{random_text(rng, 30)} {question} {random_text(rng, 30)}",
        question.upper().replace(" ", " |\n"),
        apply_random_edits(rng, question, 5, "xyz"),
        essay[300:540],
    ]
    docs_df = make_documents_df(
        spark,
        [*contaminated_texts, question[:60], random_text(rng, 500), *EDGE_CASE_TEXTS],
    )
    leaks = collect_by_doc_id(
        find_leaks(docs_df, benchmark_df, block_chars=block_chars), "leaks"
    )
    item_ids_by_doc = {
        doc_id: {leak.item_id for leak in doc_leaks}
        for doc_id, doc_leaks in leaks.items()
        if doc_leaks
    }
    assert item_ids_by_doc == {0: {1}, 1: {1}, 2: {1}, 3: {2}}
    assert len(leaks[0]) == 1

    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_by_doc_id(clean_df, "text")) == list(
        range(4, docs_df.count())
    )


def test_empty_inputs_produce_no_leaks(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_TEXTS, [None] * 7), empty_benchmark_df
        ).count()
        == 7
    )
    assert find_leaks(make_documents_df(spark, []), empty_benchmark_df).count() == 0
