import random

import numpy as np
import pyarrow as pa
import pytest

from bargain_radar.llm.license_templates import (
    LicenseTemplate,
    build_standard_templates,
)
from bargain_radar.llm.licenses import TemplateIndex, scan_licenses, winnow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    words,
)


def match_templates(texts: list[str], templates=None) -> list[list[dict]]:
    return (
        TemplateIndex(templates or build_standard_templates(), 0.6)
        .search(pa.array(texts))
        .to_pylist()
    )


def test_winnow_selects_minimum_of_each_window():
    assert winnow(np.array([77, 74, 42, 17, 98, 50, 18, 98, 8, 88]), 4).tolist() == [
        3,
        6,
        8,
    ]
    assert winnow(np.array([5, 3]), 4).tolist() == [1]


def test_each_template_matches_only_its_own_license():
    rng = random.Random(9)
    templates = build_standard_templates()
    texts = [
        f"{random_text(rng, 40)}\n# {text.upper()}\n{random_text(rng, 9)}"
        for _, text in templates
    ]
    for template, text, matches in zip(templates, texts, match_templates(texts)):
        assert [(match["license"], match["coverage"]) for match in matches] == [
            (template.license, 1)
        ]
        assert text[
            matches[0]["start"] : matches[0]["end"]
        ] == template.text.upper().strip("\n./")


def test_reports_coverage_and_span_for_modified_texts():
    rng = random.Random(10)
    terms = [f"term{i}" for i in range(100)]
    filler = words(rng, 50)
    variants = [
        (terms[:40] + filler[:12] + terms[40:], 100),
        (terms[:40] + terms[55:], 85),
        (terms[:20] + filler[:5] + terms[25:], 95),
        (terms[:65], 65),
        (terms[38:], 62),
    ]
    texts = [" ".join(filler + variant + filler) for variant, _ in variants]
    template = LicenseTemplate("Made-Up-1.0", " ".join(terms))
    for (variant, num_matched), text, (match,) in zip(
        variants, texts, match_templates(texts, [template])
    ):
        assert (match["matched_words"], match["coverage"]) == (
            num_matched,
            num_matched / 100,
        )
        assert text[match["start"] : match["end"]] == " ".join(variant)
    assert match_templates([" ".join(terms[:59])], [template]) == [[]]


def test_short_notice_requires_full_match():
    near_misses = [
        "Released under the BSD License",
        "CC BY-NC 2.0",
        "All rights",
        "reserved",
    ]
    assert match_templates(near_misses) == [[]] * 4


def test_scan_handles_long_texts_and_edge_case_rows(spark):
    filler = random_text(random.Random(11), 90_000)
    long_text = f"All rights reserved. {filler} Licensed under CC BY-NC 4.0."
    matches_by_doc = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, [long_text, *EDGE_CASE_TEXTS])),
        "matches",
    )
    license_ids = [match.license for match in matches_by_doc.pop(0)]
    assert license_ids == ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0"]
    assert list(matches_by_doc.values()) == [[]] * len(EDGE_CASE_TEXTS)
    assert (
        scan_licenses(
            make_documents_df(spark, ["x", "x"], [None, None]), templates=[]
        ).count()
        == 2
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError):
        TemplateIndex([LicenseTemplate("MIT", "MIT License")], 0.6)
