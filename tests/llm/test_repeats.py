import random

import pytest

from bargain_radar.llm import banding, repeats
from bargain_radar.llm.paragraphs import DedupRule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    find_component_minimums,
    replace_random_words,
)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_deduplicate(texts: list) -> list[list[str]]:
    """Return each text's remaining words after comparing all 50-word n-grams and all line pairs."""
    removed_positions = [set() for _ in texts]
    first_doc_by_ngram = {}
    line_shingles = {}
    for doc_id, text in enumerate(text or "" for text in texts):
        words = text.lower().split()
        for pos in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                removed_positions[doc_id].update(range(pos, pos + 50))
        pos = 0
        for line in map(str.split, text.lower().split("\n")):
            if len(line) >= 50:
                line_shingles[doc_id, pos, pos + len(line)] = set(
                    zip(*(line[offset:] for offset in range(5)))
                )
            pos += len(line)
    clusters = find_component_minimums(
        list(line_shingles),
        lambda a, b: jaccard(line_shingles[a], line_shingles[b]) >= 0.8,
    )
    for (doc_id, start, end), (canonical_doc_id, _, _) in clusters.items():
        if canonical_doc_id < doc_id:
            removed_positions[doc_id].update(range(start, end))
    return [
        [word for pos, word in enumerate((text or "").split()) if pos not in removed]
        for text, removed in zip(texts, removed_positions)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage = random_text(rng, 50)
    paragraph = random_text(rng, 90)
    tagline = random_text(rng, 49)
    short_lines = "\n".join(random_text(rng, 9) for _ in range(7))

    def pad_with_random_text(text: str, separator: str) -> str:
        return separator.join(
            [random_text(rng, rng.randint(1, 80)), text, random_text(rng, 20)]
        )

    corpus = [
        *(pad_with_random_text(passage, " ") for _ in range(40)),
        *(
            pad_with_random_text(
                replace_random_words(rng, paragraph, rng.randint(0, 3)), "\n"
            )
            for _ in range(60)
        ),
        *(pad_with_random_text(tagline, "\n") for _ in range(5)),
        *(pad_with_random_text(short_lines, " ") for _ in range(3)),
        *[random_text(rng, 60)] * 3,
        pad_with_random_text(passage.upper(), " 😀 "),
        " ".join([random_text(rng, 60)] * 3),
        f"{random_text(rng, 80_000)} {passage}",
        "ha " * 500,
        "ha " * 70,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


def test_span_removal_matches_brute_force_reference(spark, texts, either_way):
    deduped_texts = collect_by_doc_id(
        repeats.remove_duplicate_spans(make_documents_df(spark, texts)), "text"
    )
    expected_words = reference_deduplicate(texts)
    assert [
        (deduped_texts[doc_id] or "").split() for doc_id in range(len(texts))
    ] == expected_words
    for doc_id, text in enumerate(texts):
        assert deduped_texts[doc_id] == text or expected_words[doc_id] != text.split()


def test_drops_fully_duplicated_documents_and_keeps_edge_case_rows(spark):
    text = random_text(random.Random(5), 60)
    docs_df = make_documents_df(
        spark, [text, text, text, f"new\n{text}", text, None], [1, 1, 2, 3, None, 4]
    )
    deduped_df = repeats.deduplicate_text(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.text, row.spans) for row in deduped_df.collect()), key=str
    ) == [
        (1, text, "kept"),
        (1, text, "kept"),
        (3, "new\n", "kept"),
        (4, None, "kept"),
        (None, text, "kept"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.deduplicate_text(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.95, 1.0])
def test_tuned_banding_meets_target_recall(similarity):
    assert banding.Banding.tuned(similarity, 0.999).recall(similarity) >= 0.999


def test_multi_tile_bucket_preserves_connected_components(spark):
    rng = random.Random(6)
    sets = {item: set(rng.sample(range(14), rng.randint(8, 10))) for item in range(150)}
    members_df = spark.createDataFrame(
        [(item, 7, 0) for item in sets], "item long, bucket long, pivot long"
    )
    sets_df = spark.createDataFrame(
        [(k, list(v)) for k, v in sets.items()], "item long, elements array<long>"
    )
    edges = set(
        map(
            frozenset,
            banding.find_verified_edges(members_df, sets_df, 0.8, 5000).collect(),
        )
    )
    expected = find_component_minimums(
        list(sets), lambda a, b: jaccard(sets[a], sets[b]) >= 0.8
    )
    assert find_component_minimums(list(sets), lambda a, b: {a, b} in edges) == expected
    assert 1 < len(set(expected.values())) < 140


def test_dedup_rule_rejects_invalid_min_words():
    with pytest.raises(ValueError):
        DedupRule(min_words=3)
